"""Document fingerprints that tell how much two versions of a text share.

A text is cut into passages at places that its own bytes choose, so that a change
leaves the passages around it alone. Each passage's digest enters one cell of each
of three tables, where counts and digests add up: an invertible Bloom lookup table.
Subtracting the cells of two versions cancels what they share; a cell left with one
digest gives it away, and taking that out of its other cells frees further ones.

A fingerprint holds two such tables. Passages of the first are as long as it takes
to have between 8 and 32 of them, about; those of the second are four times as
long. So a fingerprint has one size for texts of any length, the second table has
four times the room for its passages when the first stays tangled, and texts whose
lengths differ still have a table in common. Everything here is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells in each of the three parts of a table, and rounds of taking digests out.
CELLS, ROUNDS = 16, 8
#: The low bits of a digest check the others.
CHECK_BITS = 24
#: Which bits of a digest choose its cell in each part.
SHIFTS = (24, 37, 50)
#: Signs that mark the ends of passages of the first and of the second table; no byte has these values.
FIRST, SECOND = "Ā", "ā"


def _quarter(number: int) -> str:
    """A regex class of a quarter of all byte values, spread over the letters of every script."""
    return "[" + "".join(f"\\x{value:02x}" for value in range(256) if value * 197 % 256 // 64 == number) + "]"


#: Where a text may be cut, as a pattern over its UTF-8 bytes with one character for each.
CUTS = rf"\n+|(?<=[.!?]) +|(?<={_quarter(1)}{_quarter(2)})"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _checked(key: Column) -> Column:
    """The upper bits of ``key`` with their own check below them."""
    upper = key.bitwiseAND(F.lit(-1 << CHECK_BITS))
    return upper.bitwiseOR(F.xxhash64(upper).bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))


def _cell(n: Column, digest: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digest.cast("long").alias("digest"))


def _put(cells: Column, passages: Column) -> Column:
    """The cells after passages (``n``, ``digest``) have entered, one cell in each part."""

    def part(number: int) -> Column:
        def enter(held: Column, x: Column) -> Column:
            at = F.shiftright(x["digest"], SHIFTS[number]).bitwiseAND(F.lit(CELLS - 1)).cast("int")
            old = F.get(held, at)
            new = _cell(old["n"] + x["n"], old["digest"].bitwiseXOR(x["digest"]))
            return F.concat(F.slice(held, F.lit(1), at), F.array(new), F.slice(held, at + 2, F.lit(CELLS)))

        return F.aggregate(passages, F.slice(cells, number * CELLS + 1, CELLS), enter)

    return F.concat(*(part(number) for number in range(len(SHIFTS))))


def _table(passages: Column) -> Column:
    digests = F.array_distinct(F.transform(F.filter(passages, lambda x: x != ""), lambda x: _checked(F.xxhash64(x))))
    empty = F.array_repeat(_cell(F.lit(0), F.lit(0)), len(SHIFTS) * CELLS)
    return _named(F.transform(digests, lambda x: _cell(F.lit(1), x)), lambda entering: _put(empty, entering))


def fingerprint(text: Column) -> Column:
    """A text's fingerprint: its ``level`` and the cells of its tables ``first`` and ``second``.

    Each level's passages are runs of four of the level below, on average. All
    cells of a null or empty text are empty. A repeated passage counts once;
    line ends and blanks behind sentences don't count.
    """
    pieces = F.split(F.decode(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), "ISO-8859-1"), CUTS)

    def tables(pieces: Column) -> Column:
        # From 32 different pieces on, each factor of four is one level: two more binary digits.
        level = F.greatest(F.lit(0), F.floor((F.length(F.bin(F.size(F.array_distinct(pieces)))) - 4) / 2)).cast("int")
        bits = lambda level: F.call_function("shiftleft", F.lit(1).cast("long"), 2 * level) - 1
        end = lambda chance, low, more: F.when(chance.bitwiseAND(low) != 0, "").when(chance.bitwiseAND(more) != 0, FIRST).otherwise(SECOND)
        marked = lambda low, more: F.array_join(F.transform(pieces, lambda x: F.concat(x, end(F.xxhash64(x, F.lit(1)), low, more))), "")
        whole = lambda level: _named(bits(level), lambda low: marked(low, 4 * low + 3))
        tables_of = lambda text, level: F.struct(level.alias("level"), _table(F.split(text, f"[{FIRST}{SECOND}]")).alias("first"), _table(F.split(F.replace(text, F.lit(FIRST), F.lit("")), SECOND)).alias("second"))
        return _named(level, lambda level: _named(whole(level), lambda text: tables_of(text, level)))

    return _named(pieces, tables)


def as_text(print_: Column) -> Column:
    """A fingerprint as text: level, first and second table, joined by ``/``.

    Cells are joined by ``-``. Each is its digest in 16 hexadecimal digits
    behind its count; cells without passages are left empty.
    """
    cell = lambda c: F.when(c["n"] == 0, "").otherwise(F.concat(c["n"].cast("string"), F.lit("."), F.lpad(F.lower(F.hex(c["digest"])), 16, "0")))
    cells = lambda table: F.array_join(F.transform(table, cell), "-")
    return F.concat_ws("/", print_["level"].cast("string"), cells(print_["first"]), cells(print_["second"]))


def differing(one: Column, two: Column) -> Column:
    """Digests of passages that only one of two tables has, with 1 or -1 for its side; null if cells stay tangled."""
    cells = F.zip_with(one, two, lambda a, b: _cell(a["n"] - b["n"], a["digest"].bitwiseXOR(b["digest"])))
    start = F.struct(cells.alias("cells"), F.array().cast("array<struct<n:int,digest:bigint>>").alias("found"), F.lit(True).alias("going"))
    alone = lambda c: (F.abs(c["n"]) == 1) & (_checked(c["digest"]) == c["digest"])

    def take_out(state: Column, freed: Column) -> Column:
        left = _named(F.transform(freed, lambda x: _cell(-x["n"], x["digest"])), lambda leaving: _put(state["cells"], leaving))
        return F.struct(left.alias("cells"), F.concat(state["found"], freed).alias("found"), (F.size(freed) > 0).alias("going"))

    def peel(state: Column, _: Column) -> Column:
        return F.when(state["going"], _named(F.array_distinct(F.filter(state["cells"], alone)), lambda freed: take_out(state, freed))).otherwise(state)

    clean = lambda state: F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, peel, lambda state: F.when(clean(state), state["found"]))


def likeness(one: Column, two: Column) -> Column:
    """Share of the passages of two fingerprints that both have, from 0 to 1; those of two empty texts are alike.

    Tables of equally long passages are subtracted, the first ones if possible.
    Where all stay tangled, or lengths are too far apart for a common table, the
    texts share little or nothing, and the likeness is 0.
    """

    def shared(a: Column, b: Column) -> Column:
        total = lambda table: F.aggregate(table, F.lit(0), lambda n, c: n + c["n"]) / len(SHIFTS)
        return _named(F.size(differing(a, b)), lambda d: F.when(d >= 0, _named(total(a) + total(b), lambda both: F.when(both == 0, 1.0).otherwise((both - d) / (both + d)))))

    above = one["level"] - two["level"]
    return F.coalesce(
        F.when(above == 0, F.coalesce(shared(one["first"], two["first"]), shared(one["second"], two["second"])))
        .when(above == 1, shared(one["first"], two["second"]))
        .when(above == -1, shared(one["second"], two["first"])),
        F.lit(0.0),
    )

