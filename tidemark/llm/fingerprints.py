"""Order MinHash fingerprints of texts, sensitive to edit distance, in DataFrame functions alone.

A text is cut into short pieces of words, and each piece with the pieces before
it forms a k-mer. A hash sends every k-mer to one of 64 cells. In each cell the
two smallest occurrence-numbered k-mers are chosen, put back into text order and
hashed as a tuple. Moving, replacing or inserting text changes tuples in
proportion to what was edited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_BITS = 6               # 64 cells
PIECE = r"\S{1,16}"        # long words and texts without spaces give several pieces
_PLACE_BITS = 26            # places of pieces in a text; the rest of a number is the k-mer's hash
_PLACES = (1 << _PLACE_BITS) - 1


def _cell(kmer: Column) -> Column:
    return F.shiftrightunsigned(kmer, 64 - CELL_BITS)


def _hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit(~_PLACES))


def _numbered(kmers: Column) -> Column:
    """Hash every k-mer with its occurrence number, keeping its place; ``kmers`` are sorted by hash and place."""
    def repeats(at: Column) -> Column:
        return F.coalesce(_hash(F.get(kmers, at)) == _hash(F.get(kmers, at - 1)), F.lit(False))

    def marked(kmer: Column, occurrence: Column) -> Column:
        return _hash(F.xxhash64(_hash(kmer), occurrence)).bitwiseOR(kmer.bitwiseAND(F.lit(_PLACES)))

    again = F.filter(F.sequence(F.lit(0), F.size(kmers) - 1), repeats)
    runs = F.zip_with(F.filter(again, lambda at: ~repeats(at - 1)), F.filter(again, lambda at: ~repeats(at + 1)),
                      lambda a, b: F.struct(a.alias("second"), b.alias("last")))
    later = F.flatten(F.transform(runs, lambda run: F.transform(
        F.sequence(run["second"], run["last"]), lambda at: marked(F.get(kmers, at), at - run["second"] + 1))))
    once = F.filter(kmers, lambda kmer, at: F.coalesce(_hash(kmer) != _hash(F.get(kmers, at - 1)), F.lit(True)))
    return F.concat(F.transform(once, lambda kmer: marked(kmer, F.lit(0))), later)


def _tuple(kmers: Column, kmer: Column, at: Column) -> Column:
    """For the first chosen k-mer of a cell: the cell and the hash of its tuple in 32 bits, else null."""
    other = F.get(kmers, at + 1)
    paired = F.coalesce(_cell(other) == _cell(kmer), F.lit(False))
    in_order = kmer.bitwiseAND(F.lit(_PLACES)) < other.bitwiseAND(F.lit(_PLACES))
    value = (F.when(~paired, F.xxhash64(_hash(kmer)))
             .when(in_order, F.xxhash64(_hash(kmer), _hash(other)))
             .otherwise(F.xxhash64(_hash(other), _hash(kmer))))
    first = F.coalesce(_cell(F.get(kmers, at - 1)) != _cell(kmer), F.lit(True))
    return F.when(first, F.shiftleft(_cell(kmer), 32 - CELL_BITS).bitwiseOR(F.shiftrightunsigned(value, 32 + CELL_BITS)))


def add_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add the array column ``name`` with the fingerprint of the column ``text``.

    The array has one number per filled cell, ascending. Null texts and texts
    of white space have an empty array. All other columns pass through, and a
    column already called ``name`` is replaced. Equal texts get equal arrays.
    """
    pieces, kmers, marked, chosen = (F.col(f"{name}_{step}") for step in ("pieces", "kmers", "marked", "chosen"))
    placed = F.transform(pieces, lambda piece, at: _hash(
        F.xxhash64(F.get(pieces, at - 2), F.get(pieces, at - 1), piece)).bitwiseOR(at.cast("long")))
    two_per_cell = F.filter(marked, lambda kmer, at: F.coalesce(_cell(F.get(marked, at - 2)) != _cell(kmer), F.lit(True)))
    tuples = F.filter(F.transform(chosen, lambda kmer, at: _tuple(chosen, kmer, at)), lambda x: x.isNotNull())
    return (texts
            .withColumn(f"{name}_pieces", F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)))
            .withColumn(f"{name}_kmers", F.sort_array(placed)).drop(f"{name}_pieces")
            .withColumn(f"{name}_marked", F.sort_array(_numbered(kmers))).drop(f"{name}_kmers")
            .withColumn(f"{name}_chosen", two_per_cell).drop(f"{name}_marked")
            .withColumn(name, F.array_sort(tuples)).drop(f"{name}_chosen"))


def fingerprint_text(fingerprint: str) -> Column:
    """A fingerprint array as a string of eight hexadecimal digits per cell."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(left: str, right: str) -> Column:
    """The share of cells with equal tuples, 0 to 1; two empty fingerprints are alike."""
    most = F.greatest(F.size(left), F.size(right))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / most)
