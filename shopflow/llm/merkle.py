"""Document fingerprints: a Merkle tree over sections, paragraphs and short pieces of text.

Sections end at blank lines, paragraphs at line breaks, and paragraphs are cut
into pieces of up to 32 characters. Each paragraph's hash covers its text, each
section's hash covers its paragraphs' and the root covers the sections'. Equal
roots mean equal texts; where roots differ, the differing branches show where.

A fingerprint is a string: the root in 64 hex digits, a colon, and the pieces'
hashes of six hex digits each, with ``,`` between paragraphs and ``/`` between
sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 2000  # documents in a window when each looks up the next one


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty."""

    def piece(x: Column) -> Column:
        return F.right(F.hex(F.xxhash64(x).bitwiseOR(F.lit(1 << 62))), F.lit(6))

    def paragraph(p: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(p, F.lit("(?s).{1,32}"), F.lit(0)), piece)
        return F.struct(F.sha2(p, 256).alias("hash"), F.array_join(pieces, "").alias("pieces"))

    def section(ps: Column) -> Column:
        hashes = F.array_join(F.transform(ps, lambda p: p["hash"]), "")
        return F.struct(F.sha2(hashes, 256).alias("hash"), F.array_join(F.transform(ps, lambda p: p["pieces"]), ",").alias("pieces"))

    def whole(sections: Column) -> Column:
        root = F.sha2(F.array_join(F.transform(sections, lambda s: s["hash"]), ""), 256)
        return F.concat(root, F.lit(":"), F.array_join(F.transform(sections, lambda s: s["pieces"]), "/"))

    parts = F.split(F.coalesce(text, F.lit("")), "\n\n")
    paragraphs = F.transform(parts, lambda s: F.transform(F.split(s, "\n"), paragraph))
    # A one-element array holds the tree, so that it is built once and read several times.
    return F.transform(F.array(F.transform(paragraphs, section)), whole)[0]


def _pieces(print_: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.substring(print_, 66, 1 << 30), F.lit("[0-9A-F]{6}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct pieces that two fingerprints have in common, from 0 to 1; 1 for equal ones."""

    def share(x: Column) -> Column:
        both = F.size(F.array_intersect(x["a"], x["b"]))
        return 2.0 * both / F.greatest(F.size(x["a"]) + F.size(x["b"]), F.lit(1))

    sets = F.array(F.struct(_pieces(a).alias("a"), _pieces(b).alias("b")))
    return F.when(a == b, 1.0).otherwise(F.transform(sets, share)[0])


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``a`` that ``b`` doesn't have; a blank line counts as a paragraph break."""
    own, other = (F.split(F.substring(x, 66, 1 << 30), "[,/]") for x in (a, b))
    marked = F.transform(own, lambda p, i: F.when(~F.array_contains(other, p), i))
    return F.filter(marked, lambda i: i.isNotNull())


def _ranges(docs: DataFrame) -> Column:
    """Number of the range that a document's id falls into, ascending with the ids; -1 for none."""
    shares = F.array(*(F.lit(k / 100) for k in range(100)))
    starts, high, rows = docs.agg(F.percentile_approx("doc_id", shares, 10_000), F.max("doc_id"), F.count("doc_id")).first()
    if not rows:
        return F.lit(-1).cast("long")
    starts = sorted(set(starts))
    ends = [*starts[1:], high + 1]
    widths = [max(1, (b - a) * NEIGHBOURS * 100 // rows) for a, b in zip(starts, ends, strict=True)]
    segment = F.greatest(F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("doc_id"))), F.lit(1))
    start, width = (F.element_at(F.array(*(F.lit(x).cast("decimal(20,0)") for x in xs)), segment) for xs in (starts, widths))
    within = F.call_function("div", F.greatest(F.col("doc_id") - start, F.lit(0)), width)
    # Never null, so that no part of the plan filters nulls out and all of them read the same shuffle.
    return F.coalesce(F.when(F.col("doc_id").isNotNull(), segment * (1 << 40) + within).cast("long"), F.lit(-1).cast("long"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller doc_id; the last one gets the first one's.

    Rows without a doc_id come last. Documents are dealt out by ranges of ids of
    about 2,000 each; only the ranges' first and last rows meet across ranges. The ranges
    are as wide as needed in each hundredth of the documents, so that ids may be dense
    in one place and far apart in another.
    """
    docs = docs.withColumn("part", _ranges(docs))
    order = Window.partitionBy("part").orderBy(F.desc_nulls_last("doc_id"), *columns)
    found = docs.select(
        "*",
        *(F.lead(c).over(order).alias(f"next_{c}") for c in columns),
        F.row_number().over(order).alias("number"),
        F.lead(F.lit(True)).over(order).alias("followed"),
    )
    names = [c for c in docs.columns if c != "part"]
    inner = found.where("followed").select(*names, *(f"next_{c}" for c in columns))
    ranges = docs.groupBy("part").agg(F.lit(1).alias("one")).drop("one")
    down = Window.orderBy(F.desc("part"))
    top = F.first("part").over(down)
    ranges = ranges.select(F.col("part"), F.coalesce(F.lead("part").over(down), top).alias("next_part"))
    heads = found.where("number = 1").select(F.col("part").alias("next_part"), *(F.col(c).alias(f"next_{c}") for c in columns))
    ends = found.where("followed is null").select("part", *names).join(ranges, "part").join(heads, "next_part")
    return inner.union(ends.select(*names, *(f"next_{c}" for c in columns)))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited copy, and see how alike they and the next document are.

    The edited copy has its last third replaced by as many characters from the
    start of the next document (by descending doc_id), or by all it has. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null text counts as
    empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text")).withColumn("print", fingerprint(F.col("text")))
    pairs = with_next(docs, ["text", "print"])
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    pairs = pairs.select("doc_id", size.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    pairs = pairs.withColumn("edited_print", fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("print").alias("fingerprint"),
        F.col("edited_print").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
