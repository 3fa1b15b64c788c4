"""Removing boilerplate: lines that stand on many distinct sites.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from txnflow.llm.tables import stored

MIN_SITES = 10
#: Sketches this precise miss by less than a tenth in practice; lines nearer to the limit are counted exactly.
SKETCH_PRECISION = 12
NEAR = 0.1


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def bare(line: Column) -> Column:
    """What identifies a line: its text without white space at the ends."""
    return F.trim(line, F.lit(" \t\r"))


def line_hash(line: Column) -> Column:
    return F.xxhash64(bare(line))


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines in ``lines(line, site, holder)`` that occur on at least ``min_sites`` distinct
    sites, each with the least of its holders as ``first``.

    One aggregation finds both: every task merges its rows of a line into one HyperLogLog sketch
    of sites and one holder before the shuffle, so a line that stands everywhere costs no more
    than others.  Where the estimate is within a tenth of the limit, the distinct sites are
    counted.
    """
    spread = stored(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_PRECISION)).alias("sites"),
        F.min("holder").alias("first")).where(F.col("sites") >= (1 - NEAR) * min_sites), "line-spread")
    clear = F.col("sites") > (1 + NEAR) * min_sites
    counted = (lines.join(spread.where(~clear), "line", "left_semi").select("line", "site").distinct()
               .groupBy("line").count().where(F.col("count") >= min_sites))
    return (spread.where(clear).unionByName(spread.where(~clear).join(counted, "line", "left_semi"))
            .select("line", "first"))


def without_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The documents without the lines that stand on ``min_sites`` or more sites.

    The first document that holds such a line keeps it, so a text copied to many sites stays
    whole once.  First means the smallest ``doc_id``; rows without an id come last, and a hash
    of text and site decides between rows that share one.  Blank lines always stay.  Documents
    without a site count as one site together.  Documents whose lines all go keep an empty
    text; null texts stay null.  All columns and rows are kept.
    """
    hashes = F.transform(lines_of(F.col("text")), lambda x: F.when(bare(x) != "", line_hash(x)))
    holder = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text", site).alias("version"))
    # What is the same for all lines of a text comes before they part, so that it is found once.
    hashed = docs.select(holder.alias("holder"), F.xxhash64(site).alias("site"), hashes.alias("hashes"))
    lines = stored(hashed.select("holder", "site", F.posexplode("hashes").alias("place", "line"))
                   .where("line is not null"), "lines")
    first = stored(boilerplate(lines, min_sites), "first-holders")
    found = (lines.join(first, "line").where("holder <> first")
             .groupBy("holder").agg(F.collect_set("place").alias("places"))
             .select(F.col("holder.doc_id").alias("found_id"), F.col("holder.version").alias("found_version"),
                     F.struct("places").alias("found")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    text = F.col("doc.text")
    same = (F.col("doc.doc_id").eqNullSafe(F.col("found_id"))
            & (F.xxhash64(text, F.col(f"doc.`{site}`")) == F.col("found_version")))
    # The exploded array of one makes splitting a step of its own; inside ``transform`` it would be repeated per line.
    split = rows.join(found, same, "left").select(
        "doc", "found", F.explode(F.array(F.when(F.col("found").isNotNull(), lines_of(text)))).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("found.places"))
    cleaned = F.when(F.col("found").isNull(), text).otherwise(
        F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n"))
    return split.select(*((cleaned if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def cleaned_texts(docs: DataFrame) -> DataFrame:
    """Each document's text without boilerplate and how many lines it has left."""
    return without_boilerplate(docs.select("doc_id", "text", "source")).select(
        "doc_id", "text", F.coalesce(F.size(lines_of(F.col("text"))), F.lit(0)).alias("n_lines"))
