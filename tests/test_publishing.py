"""What publishing to a database needs but no database: whole-row comparison and the order of the swap."""

from __future__ import annotations

from fxlake.sources import jdbc

SCHEMA = "quote string, rate double"
ROWS = [("USD", 1.5), ("USD", 1.5), (None, None), ("JPY", 160.0)]


def compared(spark, published, schema=SCHEMA):
    return tuple(jdbc.compare_rows(spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame(published, schema)).first())


def test_rows_are_compared_as_wholes(spark):
    assert compared(spark, ROWS[::-1]) == (4, 4, 0, 0, True)
    assert compared(spark, ROWS, "QUOTE string, RATE double") == (4, 4, 0, 0, True)
    assert compared(spark, [("USD", 1.5), ("USD", 1.25), *ROWS[2:]]) == (4, 4, 1, 1, False)
    assert compared(spark, ROWS + ROWS[:1]) == (4, 5, 0, 1, False)
    assert compared(spark, []) == (4, 0, 4, 0, False)
    assert compared(spark, [(1,)], "other int") == (4, 1, 4, 1, False)


def test_tables_are_swapped_by_name():
    assert jdbc.swap_statements(["gold.daily_movers"]) == ["DROP TABLE IF EXISTS gold.daily_movers", "ALTER TABLE gold.daily_movers_next RENAME TO daily_movers"]
