"""Write one file per row, with a caller-specified file name."""

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit

from wardlens.runtime.filesystem import SharedPath
from wardlens.runtime.parallel import register_pickle_by_value
from wardlens.sources.versions import Writer

register_pickle_by_value(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def document_writer(documents: DataFrame, key: Sequence[str], file_name: str) -> Writer:
    """Return a writer that saves each row's ``text`` to ``<column>=<value>/.../<file_name>``.

    Each file ends with a newline. ``key`` must be unique, with numbers or plain words as values.
    Spark's file sink cannot set file names, so the driver has to rename its output file by file.
    On a mounted file system, tasks write the files directly to avoid that. As with the sink, the
    directory must be mounted on every executor.
    """

    def write(path: str) -> None:
        folder = SharedPath(documents.sparkSession, path)
        if (root := folder.mounted_at()) is None:
            documents.select(*key, "text").write.partitionBy(*key).text(path)
            folder.name_parts(lambda _: file_name)
            return
        folder.create_folder()
        partition_dirs = (
            expr(f"'{column}=' || nvl(string({column}), '{_NULL_PARTITION}')")
            for column in key
        )
        files = documents.select(
            concat_ws("/", *partition_dirs, lit(file_name)).alias("path"), "text"
        )
        written = files.mapInArrow(partial(_write_files, root=root), "path string")
        written.write.save(format="noop", mode="append")
        SharedPath(documents.sparkSession, f"{path}/_SUCCESS").create_text("")

    return write


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically, so that task retries are idempotent."""
    if not Path(root).is_dir():
        raise FileNotFoundError(f"{root} is not mounted on every executor")
    for batch in batches:
        for path, text in zip(batch["path"].to_pylist(), batch["text"]):
            target = Path(root, path)
            target.parent.mkdir(parents=True, exist_ok=True)
            temp_path = target.with_name(f".{uuid4().hex}.pending")
            temp_path.write_bytes(text.as_buffer().to_pybytes() + b"\n")
            temp_path.replace(target)
        yield batch.select(["path"])
