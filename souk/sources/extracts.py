"""Read raw extracts with their declared all-text layout.

Fields are bound by position, every field stays text, and an extract whose
rows do not have exactly the declared number of fields fails as a whole.
The same layout is used for comma-separated files (as the marketplace ships
them) and for Parquet copies of the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.schemas import BY_SOURCE, Extract


class ExtractLayoutError(ValueError):
    """An extract does not have the declared number of fields."""


# A field count check column; never a name used by an extract.
_CORRUPT = "_corrupt_record"


def csv_options(*, multiline: bool = False, line_end: str = "\n") -> dict[str, str]:
    """Reader options shared by batch and streaming reads of CSV extracts.

    An unquoted empty field is NULL while a quoted empty field ``""`` stays an
    empty string (a marker that cannot occur in the text stands in for NULL,
    which keeps Spark from also turning ``""`` into NULL); quotes escape by
    doubling; fields are bound by position.  Naming the file's own line end
    keeps the reader from changing line breaks inside quoted text.
    """
    return {
        "header": "true",
        "enforceSchema": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": str(multiline).lower(),
        "lineSep": line_end,
        "nullValue": "\u0000",
        "emptyValue": "",
    }


def _text_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """The lines of CSV files: whether each is blank, and whether a quoted field opens or closes in it."""
    lines = spark.read.option("lineSep", line_end).text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.select((F.col("value") == "").alias("blank"), (quotes % 2).alias("turns"), "_metadata")


def _layout_of(spark: SparkSession, path: str, extract: Extract) -> tuple[str, bool]:
    """The line end of CSV files, and whether any field spans lines; blank lines between rows are an error.

    All files of an extract are taken to end their lines alike.
    """
    header = spark.read.option("lineSep", "\n").text(path).head(1)
    line_end = "\r\n" if header and header[0]["value"].endswith("\r") else "\n"
    lines = _text_lines(spark, path, line_end)
    found = lines.agg(F.max("blank").alias("blank"), F.max("turns").alias("turns")).first()
    spans = found["turns"] == 1
    if found["blank"]:
        if spans:
            # A blank line is text if a quoted field is open there.  Such files are parsed by one task each anyway.
            placed = lines.select(
                "blank", "turns", F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
            )
            before = Window.partitionBy("file").orderBy("block", "at").rowsBetween(Window.unboundedPreceding, -1)
            opened = F.coalesce(F.sum("turns").over(before), F.lit(0)) % 2 == 1
            lines = placed.withColumn("blank", F.col("blank") & ~opened)
        if lines.where("blank").head(1):
            raise ExtractLayoutError(f"blank line in {extract.source}")
    return line_end, spans


def read_csv_extract(
    spark: SparkSession, path: str, extract: Extract, *, multiline: bool | None = None
) -> DataFrame:
    """Read a comma-separated extract with a header line (see :func:`csv_options`).

    The files are looked through first for their line ends and for fields that
    span lines.  Only with such fields is each file parsed whole by one task;
    all others are split.  The reader keeps rows with the wrong number of
    fields in a corrupt-record column instead of guessing, and the returned
    frame raises when such a row is read, so a write of the result fails as a
    whole.
    """
    line_end, spans = _layout_of(spark, path, extract)
    schema = extract.text_schema.add(_CORRUPT, "string", True)
    raw = (
        spark.read.schema(schema)
        .options(**csv_options(multiline=spans if multiline is None else multiline, line_end=line_end))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(path)
    )
    checked = F.when(
        F.col(_CORRUPT).isNotNull(),
        F.raise_error(F.concat(F.lit(f"malformed row in {extract.source}: "), F.col(_CORRUPT))),
    )
    # The check is attached to the first column so that it runs for every row
    # that is written, while keeping the declared column list.
    first = extract.columns[0]
    return raw.select(
        F.coalesce(checked.cast("string"), F.col(first)).alias(first),
        *[F.col(c) for c in extract.columns[1:]],
    )


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a table as comma-separated files that :func:`read_csv_extract` reads back unchanged.

    Each file starts with a header line.  Fields with commas, quotes or line
    breaks are quoted and their quotes doubled, a backslash is plain text, and
    NULL is an empty field while an empty string is a quoted one.
    """
    (
        df.write.option("header", "true")
        .options(quote='"', escape='"', nullValue="", emptyValue='""')
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )


def read_parquet_extract(spark: SparkSession, path: str, extract: Extract) -> DataFrame:
    """Read a Parquet copy of an extract, binding its fields by position."""
    raw = spark.read.parquet(path)
    if len(raw.columns) != len(extract.columns):
        raise ExtractLayoutError(
            f"{extract.source}: expected {len(extract.columns)} fields, found {len(raw.columns)}"
        )
    return raw.select(
        [F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(raw.columns, extract.columns)]
    )


def read_extract(spark: SparkSession, path: str, extract: Extract, *, fmt: str = "parquet") -> DataFrame:
    """Read one extract from ``path`` in format ``fmt`` (``parquet`` or ``csv``)."""
    if fmt == "csv":
        return read_csv_extract(spark, path, extract)
    if fmt == "parquet":
        return read_parquet_extract(spark, path, extract)
    raise ValueError(f"unknown extract format {fmt!r}")


class RawExtracts:
    """The nine raw extracts found in one folder.

    Parquet extracts are named after the source (``raw_orders.parquet``); CSV
    extracts use the marketplace's file names.  Frames are read lazily and
    reused, so a job that needs orders twice scans them once per plan.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def path(self, source: str) -> str:
        extract = BY_SOURCE[source]
        if self.fmt == "csv":
            return f"{self.root}/{extract.csv_file}"
        return f"{self.root}/{extract.source}.parquet"

    def __getitem__(self, source: str) -> DataFrame:
        if source not in self._frames:
            self._frames[source] = read_extract(self.spark, self.path(source), BY_SOURCE[source], fmt=self.fmt)
        return self._frames[source]

    # Named accessors, so jobs read like the tables they use.
    @property
    def orders(self) -> DataFrame:
        return self["raw_orders"]

    @property
    def customers(self) -> DataFrame:
        return self["raw_customers"]

    @property
    def order_items(self) -> DataFrame:
        return self["raw_order_items"]

    @property
    def order_payments(self) -> DataFrame:
        return self["raw_order_payments"]

    @property
    def products(self) -> DataFrame:
        return self["raw_products"]

    @property
    def sellers(self) -> DataFrame:
        return self["raw_sellers"]

    @property
    def category_names(self) -> DataFrame:
        return self["raw_category_names"]

    @property
    def order_reviews(self) -> DataFrame:
        return self["raw_order_reviews"]

    @property
    def geolocation(self) -> DataFrame:
        return self["raw_geolocation"]
