"""Document fingerprints from terms of middling frequency (I-Match).

Terms that few or very many documents hold say little about copies. The lexicon keeps the
terms whose share of documents lies in a band. A document's distinct terms are
cut down to the lexicon, sorted, and hashed once for each of several random subsets of the
lexicon. A small edit leaves the subsets alone that hold none of the changed
terms. Dense subsets tell close copies apart, sparse ones survive larger edits.

Everything is a DataFrame expression. The size of the lexicon is bounded by that of a usual document, so it can
travel to every task however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored

SLOTS = 1 << 15
# One of so many lexicon terms is in a subset, a power of two; `SUBSETS` subsets of each kind. A sparse subset is part of the dense one of its number.
SPARSITY = (8, 64, 512)
SUBSETS = 16


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of a text; null counts as empty."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, low: float = 0.003, high: float = 0.1) -> DataFrame:
    """One row with an array of `SLOTS` arrays of term hashes: the terms that between `low` and `high` of all documents hold.

    A term lies in the slot of its hash modulo `SLOTS`. There are at most as many terms as a document has on average, divided by `low`.
    """
    total = docs.count()
    held = (docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
            .where(F.col("count").between(low * total, high * total))
            .groupBy(F.pmod("term", F.lit(SLOTS)).alias("slot")).agg(F.collect_list("term").alias("terms")))
    slots = docs.sparkSession.range(SLOTS).select(F.col("id").alias("slot")).join(held, "slot", "left")
    return stored(slots.agg(F.expr("transform(array_sort(collect_list(struct(slot, terms))), x -> x.terms)").alias("slots")), "lexicon")


def _fingerprint(text: Column) -> Column:
    """Array of subset hashes, four hexadecimal digits each, null for a subset without terms of the text."""
    found = terms(text)
    known = F.filter(found, lambda t: F.array_contains(F.get("slots", F.pmod(t, F.lit(SLOTS)).cast("int")), t))
    # An array of one binds the terms once for all subsets.
    held = F.transform(F.array(F.struct(found.alias("found"), known.alias("known"))),
                       lambda t: F.sort_array(F.when(F.size(t["known"]) > 0, t["known"]).otherwise(t["found"])))
    return F.flatten(F.transform(held, lambda terms_held: _subset_hashes(F.array_repeat(terms_held, SUBSETS), SPARSITY)))


def _subset_hashes(wider: Column, kinds: tuple[int, ...]) -> Column:
    """Hashes of `SUBSETS` subsets of each kind. Each is chosen from the subset of its number in `wider`, so that few terms are looked at for the sparse ones."""

    def chosen(held: Column, number: Column) -> Column:
        return F.filter(held, lambda t: F.xxhash64(t, number).bitwiseAND(F.lit(kinds[0] - 1)) == 0)

    def hashed(subset: Column) -> Column:
        return F.when(F.size(subset) > 0, F.lower(F.lpad(F.hex(F.pmod(F.xxhash64(subset), F.lit(65_536))), 4, "0")))

    def all_kinds(subsets: Column) -> Column:
        here = F.transform(subsets, hashed)
        return F.concat(here, _subset_hashes(subsets, kinds[1:])) if kinds[1:] else here

    return F.flatten(F.transform(F.array(F.transform(wider, chosen)), all_kinds))


def add_fingerprints(docs: DataFrame, lexicon_row: DataFrame, **texts: str) -> DataFrame:
    """Add a fingerprint for each `new column = text column`; the text columns go.

    A text without any lexicon term is hashed by all its terms. Equal texts have equal fingerprints.
    The lexicon is the one row of `lexicon`, joined to every document.
    """
    kept = [c for c in docs.columns if c not in {*texts, *texts.values()}]
    return docs.crossJoin(F.broadcast(lexicon_row)).select(*kept, *(_fingerprint(F.col(text)).alias(new) for new, text in texts.items()))


def likeness(left: Column, right: Column) -> Column:
    """0 to 1: one for equal fingerprints, else the best share of equal subsets among the kinds of subset.

    Subsets empty on both sides do not count. One more is added to their number, so that a few chance matches stay small.
    """
    pairs = F.arrays_zip(left.alias("a"), right.alias("b"))

    def share(part: Column) -> Column:
        return F.size(F.filter(part, lambda p: p["a"] == p["b"])) / (F.size(F.filter(part, lambda p: p["a"].isNotNull() | p["b"].isNotNull())) + 1)

    best = F.greatest(*(share(F.slice(pairs, 1 + i * SUBSETS, SUBSETS)) for i in range(len(SPARSITY))))
    return F.when(text_form(left) == text_form(right), F.lit(1.0)).otherwise(best)


def text_form(print_: Column) -> Column:
    """The fingerprint as one string."""
    return F.array_join(print_, "", "----")
