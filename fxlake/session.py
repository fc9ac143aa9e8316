"""Session helpers: ship this package to executors for the few steps that run
Python on them (grouped pandas steps, the API fetch, model scoring).
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from fxlake.sources.store import checkpoint_root

_SHIPPED_FLAG = "spark.fxlake.shippedArchive"


def _package_archive() -> tuple[bytes, str]:
    root = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(root.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts and path.suffix in (".py", ".sql"):
                zf.write(path, str(Path("fxlake") / path.relative_to(root)))
    data = buf.getvalue()
    return data, hashlib.sha256(data).hexdigest()[:16]


def ship_package(spark: SparkSession) -> None:
    """Make ``fxlake`` importable in Python workers, once per session.

    The archive is written to the shared checkpoint folder, named by its
    content hash, and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_FLAG, None):
        return
    data, digest = _package_archive()
    target = f"{checkpoint_root(spark)}/fxlake-code/fxlake-{digest}.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        out.write(bytearray(data))
        out.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_FLAG, target)
