"""Document fingerprints as invertible Bloom lookup tables of paragraph pieces.

A text is cut into the clauses of its paragraphs and each distinct piece is
hashed to a 64-bit digest.  The fingerprint holds a fixed number of cells;
every digest is added to one cell of each of three tables, a cell keeping the
count, the XOR and a checksum of its digests.  Subtracting two fingerprints
cell by cell cancels what both texts share.  Cells left with a single digest
give that digest away; taking it out of its other cells frees further ones
("peeling") until the differing digests of both sides are known.

The table has room for about fifteen differences.  When peeling gets stuck, the
digests are split by hash over more tables of the same size, as many as the
texts need, and peeled again.  Only the parts that are still stuck are retried,
with more room each time.

Everything is a Spark expression evaluated inside the row: no Python worker
and no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TABLES = 3
_WIDTH = 8  # cells per table, a power of two
_CELLS = _TABLES * _WIDTH
_ROUNDS = 12
# Digests per set of tables at the first and the second retry.
_RETRY_LOAD = (10, 3)

# A paragraph is a line; long ones are cut at white space after at most this many characters.
_PIECE = r"\S[^\n]{0,99}(?!\S)|\S+"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``."""
    return F.transform(F.array(value), body)[0]


def piece_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraph pieces of a text; NULL counts as empty."""
    pieces = F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), F.lit(0)))
    return F.transform(pieces, lambda p: F.xxhash64(p))


def _place(digest: Column, table: int) -> Column:
    """Cell of a digest within a table; each table looks at other bits."""
    return F.shiftright(digest, 16 * table).bitwiseAND(F.lit(_WIDTH - 1))


def _places(digest: Column) -> Column:
    """Positions of a digest among all cells, as the bits of a number."""
    bits = [F.call_function("shiftleft", F.lit(1 << t * _WIDTH), _place(digest, t).cast("int")) for t in range(_TABLES)]
    return reduce(Column.bitwiseOR, bits)


def _holds(places: Column, at: Column) -> Column:
    return F.call_function("shiftright", places, at).bitwiseAND(F.lit(1)) == 1


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))


def cells(digests: Column) -> Column:
    """Fingerprint of an array of digests: cells of (n, keys, sums), table after table."""

    def cell(members: Column) -> Column:
        return F.struct(
            F.size(members).alias("n"),
            _xor(members).alias("keys"),
            _xor(F.transform(members, lambda d: F.xxhash64(d))).alias("sums"),
        )

    def table(t: int) -> Column:
        at = F.array(*[F.lit(c).cast("long") for c in range(_WIDTH)])
        return F.transform(F.transform(at, lambda c: F.filter(digests, lambda d: _place(d, t) == c)), cell)

    return F.concat(*[table(t) for t in range(_TABLES)])


def subtract(left: Column, right: Column) -> Column:
    """Cell-wise difference of two fingerprints."""
    return F.zip_with(
        left,
        right,
        lambda a, b: F.struct(
            (a["n"] - b["n"]).alias("n"),
            a["keys"].bitwiseXOR(b["keys"]).alias("keys"),
            a["sums"].bitwiseXOR(b["sums"]).alias("sums"),
        ),
    )


def _is_pure(cell: Column) -> Column:
    return (F.abs(cell["n"]) == 1) & (F.xxhash64(cell["keys"]) == cell["sums"])


def peel(difference: Column) -> Column:
    """Digests held by the left and by the right side only, or NULL if peeling gets stuck.

    Returns a struct of two arrays, ``left`` and ``right``.
    """
    entry = "array<struct<n:int,keys:bigint,sums:bigint>>"
    start = F.struct(difference.alias("cells"), F.array().cast(entry).alias("found"), F.lit(False).alias("done"))

    def round_(state: Column, _: Column) -> Column:
        pure = F.array_distinct(F.filter(state["cells"], _is_pure))
        placed = F.transform(pure, lambda p: F.struct(p.alias("cell"), _places(p["keys"]).alias("places")))

        def without(found: Column) -> Column:
            def cleared(cell: Column, at: Column) -> Column:
                return F.aggregate(
                    found,
                    cell,
                    lambda c, p: F.when(
                        _holds(p["places"], at),
                        F.struct(
                            (c["n"] - p["cell"]["n"]).alias("n"),
                            c["keys"].bitwiseXOR(p["cell"]["keys"]).alias("keys"),
                            c["sums"].bitwiseXOR(p["cell"]["sums"]).alias("sums"),
                        ),
                    ).otherwise(c),
                )

            return F.struct(
                F.transform(state["cells"], cleared).alias("cells"),
                F.concat(state["found"], F.transform(found, lambda p: p["cell"])).alias("found"),
                (F.size(found) == 0).alias("done"),
            )

        return F.when(state["done"], state).otherwise(_let(placed, without))

    def result(state: Column) -> Column:
        empty = F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["keys"] == 0) & (c["sums"] == 0))

        def side(sign: int) -> Column:
            return F.transform(F.filter(state["found"], lambda f: f["n"] == sign), lambda f: f["keys"])

        return F.when(empty, F.struct(side(1).alias("left"), side(-1).alias("right")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, round_, result)


def _split(left: Column, right: Column, parts: Column, seed: int) -> Column:
    """Deal the digests of both sides over ``parts`` by their hash."""

    def part(at: Column) -> Column:
        def own(digests: Column) -> Column:
            return F.filter(digests, lambda d: F.pmod(F.xxhash64(d, F.lit(seed)), parts) == at)

        return F.struct(own(left).alias("left"), own(right).alias("right"))

    return F.transform(F.sequence(F.lit(0), parts - F.lit(1)), part)


def with_differences(df: DataFrame, name: str, left: str, right: str) -> DataFrame:
    """Add ``name``: how many digests only the left and only the right side holds.

    ``left`` and ``right`` name columns with a ``digests`` array and its
    ``cells``.  Rows whose fingerprints are too different to be peeled are
    retried with their digests split over more tables, over two levels so a
    very long text does not pass all its digests to every table.  The later
    steps are evaluated for those rows only.
    """
    sides = ("left", "right")

    def plus(found: Column, more: Column) -> Column:
        return F.struct(*[(found[s] + F.coalesce(more[s], F.lit(0))).alias(s) for s in sides])

    def total(parts: Column) -> Column:
        return F.struct(*[F.aggregate(parts, F.lit(0), lambda n, p: n + F.size(p[s])).alias(s) for s in sides])

    l, r = F.col(left)["digests"], F.col(right)["digests"]
    df = df.withColumn("_cells", subtract(F.col(left)["cells"], F.col(right)["cells"]))
    df = df.withColumn("_peeled", F.array(peel(F.col("_cells"))))
    df = df.withColumn("_parts", F.array(F.struct(l.alias("left"), r.alias("right"))))
    df = df.withColumn(name, F.struct(*[F.lit(0).alias(s) for s in sides]))
    for load in (*_RETRY_LOAD, None):
        df = df.withColumn(name, plus(F.col(name), total(F.filter("_peeled", lambda p: p.isNotNull()))))
        df = df.withColumn("_stuck", F.filter("_parts", lambda p, i: F.get("_peeled", i).isNull()))
        df = df.withColumn(
            "_open",
            F.when(
                F.size("_stuck") > 0,
                F.struct(*[F.flatten(F.transform("_stuck", lambda p: p[s])).alias(s) for s in sides]),
            ),
        )
        l, r = F.col("_open")["left"], F.col("_open")["right"]
        if load is None:
            break
        df = df.withColumn("_n", F.ceil(F.sqrt((F.size(l) + F.size(r)) / F.lit(load))).cast("int"))
        df = df.withColumn("_coarse", F.when(F.col("_open").isNotNull(), _split(l, r, F.col("_n"), load)))
        df = df.withColumn(
            "_parts",
            F.flatten(F.transform("_coarse", lambda c: _split(c["left"], c["right"], F.col("_n"), load + 1000))),
        )
        df = df.withColumn(
            "_left", F.transform("_parts", lambda p: cells(p["left"]))
        ).withColumn("_right", F.transform("_parts", lambda p: cells(p["right"])))
        df = df.withColumn("_cells", F.zip_with("_left", "_right", subtract))
        df = df.withColumn("_peeled", F.transform("_cells", peel))
    # Two digests that share every cell in each attempt cannot be told apart by peeling.
    direct = F.struct(F.size(F.array_except(l, r)).alias("left"), F.size(F.array_except(r, l)).alias("right"))
    direct = F.when(F.col("_open").isNotNull(), direct)
    return df.withColumn(name, plus(F.col(name), direct)).drop(
        "_cells", "_peeled", "_n", "_coarse", "_parts", "_left", "_right", "_stuck", "_open"
    )


def likeness(left: Column, right: Column, difference: Column) -> Column:
    """Shared share of the pieces of two texts, 0 to 1; two texts without pieces are alike."""
    n, m = F.size(left["digests"]), F.size(right["digests"])
    return F.when(n + m == 0, F.lit(1.0)).otherwise((n - difference["left"]) / (m + difference["left"]))


def written(fingerprint: Column) -> Column:
    """Fingerprint as text: the non-empty cells as ``position:count:keys:sums`` in hex."""
    filled = F.filter(
        F.transform(
            fingerprint,
            lambda c, i: F.when(c["n"] != 0, F.concat_ws(":", F.hex(i), F.hex(c["n"]), F.hex(c["keys"]), F.hex(c["sums"]))),
        ),
        lambda c: c.isNotNull(),
    )
    return F.array_join(filled, " ")


def compare_versions(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint a text column and measure its likeness to other text columns of the same row.

    ``others`` maps the name of a result column to the text column compared.
    Adds ``<column>_fingerprint`` for every text column and the likenesses;
    other columns are kept.  NULL texts count as empty; equal texts have equal
    fingerprints.
    """
    columns = list(dict.fromkeys([text, *others.values()]))
    out = docs.withColumns({f"_d_{c}": piece_digests(F.col(c)) for c in columns})
    out = out.withColumns(
        {f"_s_{c}": F.struct(F.col(f"_d_{c}").alias("digests"), cells(F.col(f"_d_{c}")).alias("cells")) for c in columns}
    )
    for name, c in others.items():
        out = with_differences(out, f"_n_{name}", f"_s_{text}", f"_s_{c}")
        out = out.withColumn(name, likeness(F.col(f"_s_{text}"), F.col(f"_s_{c}"), F.col(f"_n_{name}")))
    out = out.withColumns({f"{c}_fingerprint": written(F.col(f"_s_{c}")["cells"]) for c in columns})
    return out.drop(*[f"_{k}_{c}" for c in columns for k in "ds"], *[f"_n_{name}" for name in others])
