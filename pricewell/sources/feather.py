"""A Spark data source for folders of Arrow IPC (Feather v2) files: format `feather`.

Writing: every task streams its Arrow batches into one file of its own. Every
write records its committed files in a manifest of its own, so files of failed or
repeated task attempts are never read, and writes that overlap keep each other's
files. A manifest also keeps each file's size and number of record batches, so a
read is planned without opening the files. Reading: record batches in input
partitions of about 128 MB, optionally only some columns (the `columns` option),
which are all that is read then. Rows that simple filters reject are dropped in
the reading task, before they reach Spark.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, GreaterThan,
                                    GreaterThanOrEqual, In, InputPartition, IsNotNull, IsNull, LessThan,
                                    LessThanOrEqual, StringContains, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import BooleanType, DateType, IntegralType, StringType, StructType

from pricewell.sources.paths import file_system

FORMAT = "feather"
MANIFEST = "_manifest"
PARTITION_BYTES = 128 << 20


def _join(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def _manifest(folder: str) -> dict[str, list[int]] | None:
    """[record batches, bytes] by name of the files that any write committed; None if the folder has no manifest."""
    from pyarrow import fs as pafs
    filesystem, root = file_system(folder)
    found = [i.path for i in filesystem.get_file_info(pafs.FileSelector(root, allow_not_found=True))
             if i.base_name.startswith(MANIFEST) and i.base_name.endswith(".json")]
    files = {}
    for path in sorted(found):
        with filesystem.open_input_stream(path) as f:
            files |= json.loads(f.read().decode())["files"]
    return files if found else None


def _add_manifest(folder: str, files: dict[str, list[int]]) -> None:
    """Record files as part of the table; the manifest appears whole or not at all."""
    filesystem, root = file_system(folder)
    filesystem.create_dir(root, recursive=True)
    name = f"{MANIFEST}-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(_join(root, f"{name}.new")) as f:
        f.write(json.dumps({"files": files}).encode())
    filesystem.move(_join(root, f"{name}.new"), _join(root, f"{name}.json"))


def _arrow_files(folder: str) -> list[str]:
    from pyarrow import fs as pafs
    filesystem, root = file_system(folder)
    infos = filesystem.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    return sorted(_join(folder, i.base_name) for i in infos
                  if i.type == pafs.FileType.File and i.base_name.endswith((".arrow", ".feather")))


def list_files(folder: str) -> list[str]:
    """Committed files of a folder (from its manifests), else every `.arrow`/`.feather` file."""
    committed = _manifest(folder)
    return _arrow_files(folder) if committed is None else [_join(folder, n) for n in committed]


def _measure(file: str) -> list[int]:
    from pyarrow import ipc
    filesystem, p = file_system(file)
    with filesystem.open_input_file(p) as f:
        return [ipc.open_file(f).num_record_batches, f.size()]


@dataclass
class _Written(WriterCommitMessage):
    name: str
    batches: int
    size: int


class FeatherWriter(DataSourceArrowWriter):
    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.schema = schema
        # Files that are there before the first write stay part of the table. They are listed before the look for a
        # manifest: a write that overlaps this one adds its manifest first, so its unfinished files are not taken for them.
        earlier = _arrow_files(path)
        if _manifest(path) is None:
            _add_manifest(path, {f.rpartition("/")[2]: _measure(f) for f in earlier})

    def write(self, iterator):
        from pyarrow import ipc
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        name = f"part-{part:05d}-{uuid.uuid4().hex}.arrow"
        filesystem, root = file_system(self.path)
        filesystem.create_dir(root, recursive=True)
        batches = 0
        with filesystem.open_output_stream(_join(root, name)) as sink:
            writer = None
            for batch in iterator:
                if writer is None:
                    writer = ipc.new_file(sink, batch.schema)
                writer.write_batch(batch)
                batches += 1
            if writer is None:
                from pyspark.sql.pandas.types import to_arrow_schema
                writer = ipc.new_file(sink, to_arrow_schema(self.schema))
            writer.close()
            size = sink.tell()
        return _Written(name, batches, size)

    def commit(self, messages):
        _add_manifest(self.path, {m.name: [m.batches, m.size] for m in messages if m is not None})

    def abort(self, messages):
        filesystem, root = file_system(self.path)
        for m in messages:
            if m is not None:
                filesystem.delete_file(_join(root, m.name))


class _Batches(InputPartition):
    def __init__(self, file: str, start: int, stop: int):
        super().__init__((file, start, stop))
        self.file, self.start, self.stop = file, start, stop


# Filters that mean the same to Arrow as to Spark, with the Arrow function of each.
COMPARISONS = {EqualTo: "equal", GreaterThan: "greater", GreaterThanOrEqual: "greater_equal",
               LessThan: "less", LessThanOrEqual: "less_equal"}
# Types that both compare alike; floating-point numbers are not among them because of NaN.
COMPARABLE = (StringType, IntegralType, BooleanType, DateType)


def _passes(batch, test):
    """The rows of a record batch that a filter lets through, as a mask."""
    import pyarrow as pa
    import pyarrow.compute as pc
    values = batch.column(test.attribute[0])
    if isinstance(test, IsNull):
        return pc.is_null(values)
    if isinstance(test, IsNotNull):
        return pc.is_valid(values)
    if isinstance(test, In):
        return pc.is_in(values, value_set=pa.array([v for v in test.value if v is not None], values.type))
    if isinstance(test, StringStartsWith):
        return pc.starts_with(values, test.value)
    if isinstance(test, StringContains):
        return pc.match_substring(values, test.value)
    return pc.call_function(COMPARISONS[type(test)], [values, pa.scalar(test.value, values.type)])


class FeatherReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.names = [f.name for f in schema.fields]
        self.comparable = {f.name for f in schema.fields if isinstance(f.dataType, COMPARABLE)}
        self.filters = []

    def pushFilters(self, filters):
        """Take over the filters on single columns that Arrow answers as Spark does; Spark applies the others."""
        known = (*COMPARISONS, In, IsNull, IsNotNull, StringStartsWith, StringContains)
        for test in filters:
            if isinstance(test, known) and len(test.attribute) == 1 and test.attribute[0] in self.comparable:
                self.filters.append(test)
            else:
                yield test

    def partitions(self):
        committed, parts = _manifest(self.path), []
        for file in list_files(self.path):
            batches, size = committed[file.rpartition("/")[2]] if committed is not None else _measure(file)
            step = max(1, PARTITION_BYTES * batches // max(size, 1))
            parts += [_Batches(file, i, min(i + step, batches)) for i in range(0, batches, step)]
        return parts or [_Batches("", 0, 0)]

    def read(self, partition: _Batches):
        from pyarrow import ipc
        if partition.start == partition.stop:
            return
        filesystem, p = file_system(partition.file)
        with filesystem.open_input_file(p) as f:
            wanted = [ipc.open_file(f).schema.get_field_index(n) for n in self.names]
            reader = ipc.open_file(f, options=ipc.IpcReadOptions(included_fields=sorted(wanted)))
            for i in range(partition.start, partition.stop):
                batch = reader.get_batch(i).select(self.names)
                for test in self.filters:
                    batch = batch.filter(_passes(batch, test))
                if batch.num_rows:
                    yield batch


class FeatherDataSource(DataSource):
    """Options: `path`; for reading, optional `columns` (comma-separated names to keep)."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        from pyarrow import ipc
        from pyspark.sql.pandas.types import from_arrow_schema
        files = list_files(self.options["path"])
        if not files:
            raise ValueError(f"no Arrow IPC files under {self.options['path']}")
        filesystem, p = file_system(files[0])
        with filesystem.open_input_file(p) as f:
            schema = ipc.open_file(f).schema
        wanted = self.options.get("columns")
        if wanted:
            names = [c.strip() for c in wanted.split(",")]
            missing = [c for c in names if c not in schema.names]
            if missing:
                raise ValueError(f"columns {missing} are not in {self.options['path']}")
            import pyarrow as pa
            schema = pa.schema([schema.field(c) for c in names])
        return from_arrow_schema(schema)

    def reader(self, schema: StructType):
        return FeatherReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool):
        return FeatherWriter(self.options["path"], schema)


def register(spark: SparkSession) -> None:
    """Make the format known to a session, and let Spark hand filters to sources written in Python."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FeatherDataSource)


def write_feather(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write `df` as a folder of Arrow IPC files, one per task.

    `mode="errorifexists"` refuses a folder that already holds Arrow files;
    `mode="append"` adds new files beside them (existing files are never removed).
    """
    from pyarrow import fs as pafs
    if mode not in ("errorifexists", "append"):
        raise ValueError("mode must be 'errorifexists' or 'append'")
    filesystem, root = file_system(path)
    if mode == "errorifexists" and filesystem.get_file_info(root).type == pafs.FileType.Directory \
            and list_files(path):
        raise ValueError(f"{path} already holds Arrow IPC files")
    register(df.sparkSession)
    df.write.format(FORMAT).mode("append").save(path)
    return path


def read_feather(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    register(spark)
    reader = spark.read.format(FORMAT)
    if columns:
        reader = reader.option("columns", ",".join(columns))
    return reader.load(path)
