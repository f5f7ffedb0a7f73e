"""A Spark data source for zip archives of CSV files: `spark.read.format("zipped_csv")`.

Archives are read in parallel, and the members of a large archive are dealt to
one task per 128 MB. A read is planned from the files' sizes alone. Each member is
parsed by Arrow's streaming CSV reader (quoted line breaks kept inside values)
and handed to Spark as Arrow record batches. Every column is text.

A member whose header differs from the table's, or an archive that cannot be
opened, fails the job with an error naming the file; no rows of unreadable
bytes are ever produced. An archive without members has no rows. Zip members are not splittable: convert large
archives once to Parquet and query that.
"""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from pricewell.sources.csv_text import NA_TOKENS

from pricewell.sources.paths import file_system

FORMAT = "zipped_csv"
PARTITION_BYTES = 128 << 20
SMALL_BYTES = 1 << 16
"""Archives up to this size are read at once: `zipfile` looks for parts that end before the start of a very short one."""


def list_archives(path: str) -> dict[str, int]:
    """The `.zip` files at `path` (a file or a folder, searched recursively) in order, with their sizes."""
    from pyarrow import fs as pafs
    filesystem, root = file_system(path)
    info = filesystem.get_file_info(root)
    if info.type == pafs.FileType.File:
        return {path: info.size}
    sel = pafs.FileSelector(root, recursive=True)
    prefix = path[: len(path) - len(root)] if "://" in path else ""
    return {prefix + f.path: f.size for f in sorted(filesystem.get_file_info(sel), key=lambda f: f.path)
            if f.type == pafs.FileType.File and f.path.endswith(".zip")}


def _open_zip(archive: str) -> zipfile.ZipFile:
    filesystem, p = file_system(archive)
    try:
        file = filesystem.open_input_file(p)
        return zipfile.ZipFile(io.BytesIO(file.read()) if file.size() <= SMALL_BYTES else file)
    except (zipfile.BadZipFile, OSError) as e:
        raise ValueError(f"cannot open zip archive {archive}: {e}") from e


def _members(zf: zipfile.ZipFile) -> list[str]:
    return [m.filename for m in zf.infolist() if not m.is_dir()]


def _csv_stream(zf: zipfile.ZipFile, member: str, column_names=None):
    import pyarrow as pa
    from pyarrow import csv
    raw = zf.open(member)
    read = csv.ReadOptions(block_size=16 << 20, column_names=column_names,
                           skip_rows=1 if column_names else 0)
    parse = csv.ParseOptions(newlines_in_values=True, double_quote=True)
    conv = csv.ConvertOptions(null_values=list(NA_TOKENS) + [""], strings_can_be_null=True,
                              quoted_strings_can_be_null=True, column_types=None if column_names is None
                              else {c: pa.string() for c in column_names})
    return csv.open_csv(raw, read_options=read, parse_options=parse, convert_options=conv)


def _header(zf: zipfile.ZipFile, member: str) -> list[str]:
    import csv as pycsv
    with zf.open(member) as f:
        line = next(pycsv.reader(io.TextIOWrapper(f, encoding="utf-8", newline="")), None)
    if line is None:
        raise ValueError(f"member {member} has no header row")
    return line


class _Members(InputPartition):
    """Every `step`-th member of an archive from `first` on."""

    def __init__(self, archive: str, first: int, step: int):
        super().__init__((archive, first, step))
        self.archive, self.first, self.step = archive, first, step


class ZippedCsvReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.names = [f.name for f in schema.fields]

    def partitions(self):
        steps = {archive: size // PARTITION_BYTES + 1 for archive, size in list_archives(self.path).items()}
        return [_Members(archive, i, step) for archive, step in steps.items() for i in range(step)]

    def read(self, partition: _Members):
        with _open_zip(partition.archive) as zf:
            for member in _members(zf)[partition.first::partition.step]:
                yield from self._rows(zf, partition.archive, member)

    def _rows(self, zf: zipfile.ZipFile, archive: str, member: str):
        import pyarrow as pa
        try:
            header = _header(zf, member)
        except (zipfile.BadZipFile, OSError, UnicodeDecodeError) as e:
            raise ValueError(f"cannot read {member} in {archive}: {e}") from e
        if header != self.names:
            raise ValueError(f"header of {member} in {archive} differs from the table's columns: "
                             f"{header} != {self.names}")
        for batch in _csv_stream(zf, member, self.names):
            yield pa.RecordBatch.from_arrays([c.cast(pa.string()) for c in batch.columns], names=self.names)


class ZippedCsvDataSource(DataSource):
    """Options: `path` (a zip file or a folder of them). Schema: the first member's header, all string."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        archives = list(list_archives(self.options["path"]))
        if not archives:
            raise ValueError(f"no zip archives under {self.options['path']}")
        for archive in archives:
            with _open_zip(archive) as zf:
                for member in _members(zf)[:1]:
                    return StructType([StructField(n, StringType(), True) for n in _header(zf, member)])
        raise ValueError(f"all zip archives under {self.options['path']} are empty")

    def reader(self, schema: StructType):
        return ZippedCsvReader(self.options["path"], schema)


def read_zipped_csv(spark: SparkSession, path: str) -> DataFrame:
    """All-text table from every CSV member of the zip archives at `path`."""
    spark.dataSource.register(ZippedCsvDataSource)
    return spark.read.format(FORMAT).load(path)
