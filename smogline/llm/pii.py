"""Personal data in texts, also where it is disguised.

Plain identifiers are found in the text as it is. Then small transducers rewrite
disguises - look-alike letters, spelled digits, "(at)" and "dot" - and note
where each rewritten piece came from. What the same rules find across rewritten
pieces is mapped back to the characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the Latin ones below them; full-width forms follow by rule.
LOOK_ALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧοѵ",
    "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXov",
) | {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
LOOKS_LIKE = re.compile("[" + "".join(map(chr, LOOK_ALIKES)).replace("\\", r"\\").replace("]", r"\]") + "]")

#: Digits from 0 to 9 in English, Spanish, French and German.
DIGIT_WORDS = """zero one two three four five six seven eight nine
cero uno dos tres cuatro cinco seis siete ocho nueve
zéro un deux trois quatre cinq six sept huit neuf
null eins zwei drei vier fünf sechs sieben acht neun"""
DIGITS = {word: str(i) for line in DIGIT_WORDS.splitlines() for i, word in enumerate(line.split())} | {"oh": "0", "plus": "+"}
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
_DIGIT = "|".join(sorted(DIGITS, key=len, reverse=True))
#: Numbers and spelled digits in a row, in small letters. The end of a sentence parts them.
UNIT = re.compile(rf"\b(?:{_DIGIT})\b|[0-9]+")
_GAP = rf"(?:{_DOT}|[\s,()-]+|\.)"
NUMBERS = re.compile(rf"(?:\b(?:{_DIGIT})\b|(?<![0-9])[0-9]+)(?:{_GAP}(?:(?:{_DIGIT})\b|[0-9]+))+")
DOT, SPACE = re.compile(_DOT), re.compile(r"[\s,-]+")
#: Fewer digits make no identifier.
FEWEST_DIGITS = 4
#: Digits that are also articles or exclamations. Alone beside a number that is whole without them, they are words.
ARTICLE_BEHIND = re.compile(r"(?<=[0-9])[\s,()-]+(?:one|uno?|oh)$", re.IGNORECASE)
ARTICLE_BEFORE = re.compile(r"^(?:one|uno?|oh)[\s,()-]+(?=[0-9])", re.IGNORECASE)
WHOLE_PHONE = 11

_AT = r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+|\s*@\s*)"
_NAME = r"[A-Za-z0-9_%+-]+"
#: An address with a bracketed "at", or with an "at" of any kind and a disguised dot behind it.
DISGUISED = re.compile(
    rf"(?<![A-Za-z0-9_%+-]){_NAME}(?:(?:{_DOT}|\.){_NAME}){{0,5}}(?:\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*[A-Za-z0-9-]+(?:{_DOT}|\.)|{_AT}[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*{_DOT})[A-Za-z0-9-]+(?:(?:{_DOT}|\.)[A-Za-z0-9-]+)*",
    re.IGNORECASE,
)
DISGUISED_PART = re.compile(rf"(?P<dot>{_DOT})|(?P<at>{_AT})", re.IGNORECASE)
#: With bare words for "at" and "dot", an address ends in one of these: common and country domains that aren't everyday words.
TOP_LEVELS = frozenset(
    """com org net edu gov mil int info biz io ai dev app xyz
    ac ad ae af ag al ao aq ar at au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bw bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz
    de dj dk dm dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu ie il im iq ir it
    je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx mz
    na nc ne nf ng ni nl np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm sn sr ss st sv sx sy sz
    tc td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw""".split()
)
BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]", re.IGNORECASE)
HINT = re.compile(rf"{BRACKETED.pattern}|\sdot\s", re.IGNORECASE)

Span = tuple[int, int]


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _addresses(text: str) -> Iterator[Span]:
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            yield match.span()


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for match in CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _phones(text: str) -> Iterator[Span]:
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match.group())) <= 15:
                yield match.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = dict(zip(KINDS, (_emails, _addresses, _cards, _phones), strict=True))


class _Rewritten:
    """A text with replaced pieces that knows the source of every character."""

    def __init__(self, text: str, pieces: list[tuple[int, int, str]]):
        self.at, self.source, self.changed = [], [], []
        parts, size, end = [], 0, 0
        for start, stop, new in [*sorted(pieces), (len(text), len(text), "")]:
            for a, b, part, changed in ((end, start, text[end:start], False), (start, stop, new, True)):
                if part:
                    self.at.append(size)
                    self.source.append((a, b))
                    self.changed.append(changed)
                    parts.append(part)
                    size += len(part)
            end = stop
        self.text = "".join(parts)

    def span(self, start: int, end: int) -> Span | None:
        """Source of these characters, if any of them was rewritten."""
        i, j = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        if not any(self.changed[i : j + 1]):
            return None
        first = self.source[i][0] + (0 if self.changed[i] else start - self.at[i])
        last = self.source[j][1] if self.changed[j] else self.source[j][0] + end - self.at[j]
        return first, last


def _number_pieces(text: str) -> Iterator[tuple[int, int, str]]:
    """Spelled digits and disguised dots among numbers; digits that are named one by one are joined."""
    for match in NUMBERS.finditer(text):
        if match.group().replace(".", "").isdecimal():
            continue
        units = list(UNIT.finditer(text, *match.span()))
        if sum(1 if m.group() in DIGITS else len(m.group()) for m in units) < FEWEST_DIGITS:
            continue
        before = None
        for m in units:
            spelled = m.group() in DIGITS
            if before:
                gap, near = text[before.end() : m.start()], spelled or before.group() in DIGITS
                if DOT.fullmatch(gap):
                    yield before.end(), m.start(), "."
                elif near and SPACE.fullmatch(gap):
                    single = (spelled or len(m.group()) == 1) and (before.group() in DIGITS or len(before.group()) == 1)
                    yield before.end(), m.start(), "" if single or before.group() == "plus" else " "
            if spelled:
                yield m.start(), m.end(), DIGITS[m.group()]
            before = m


def _without_article(kind: str, source: str, new: str) -> tuple[int, int]:
    """Characters to leave out at both ends of an identifier's source, for an article that reads as a digit."""
    behind, before = ARTICLE_BEHIND.search(source), ARTICLE_BEFORE.search(source)
    for match, rest in ((behind, new[:-1].rstrip(" ")), (before, new[1:].lstrip(" "))):
        if match and list(FINDERS[kind](rest)) == [(0, len(rest))] and (kind != "phone" or sum(map(str.isdigit, rest)) >= WHOLE_PHONE):
            return (0, len(match.group())) if match is behind else (len(match.group()), 0)
    return 0, 0


def _pieces(text: str) -> list[tuple[int, int, str]]:
    """Disguised parts of a text whose look-alike letters are already plain."""
    found = []
    if HINT.search(text):
        for match in DISGUISED.finditer(text):
            if BRACKETED.search(match.group()) or re.split(r"\W+", match.group())[-1].lower() in TOP_LEVELS:
                found += [(m.start(), m.end(), "." if m["dot"] else "@") for m in DISGUISED_PART.finditer(text, *match.span())]
    found += _number_pieces(text.replace("İ", "i").lower())
    found.sort()
    return [x for i, x in enumerate(found) if i == 0 or x[0] >= found[i - 1][1]]


def find_personal_data(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start and end of all identifiers, and whether they stand there plainly, in order of start and kind.

    Where a part of a disguised identifier looks like a plain one, both are given.
    """
    plain = {kind: list(find(text)) for kind, find in FINDERS.items()}
    found = [(kind, *span, True) for kind, spans in plain.items() for span in spans]
    letters = text if text.isascii() or not LOOKS_LIKE.search(text) else text.translate(LOOK_ALIKES)
    pieces = _pieces(letters)
    if letters is not text:
        taken = {i for a, b, _ in pieces for i in range(a, b)}
        pieces += [(m.start(), m.end(), letters[m.start()]) for m in LOOKS_LIKE.finditer(text) if m.start() not in taken]
    if pieces:
        rewritten = _Rewritten(letters, pieces)
        for kind, find in FINDERS.items():
            for span in find(rewritten.text):
                if source := rewritten.span(*span):
                    first, last = _without_article(kind, letters[slice(*source)], rewritten.text[slice(*span)])
                    source = source[0] + first, source[1] - last
                    if source not in plain[kind]:
                        found.append((kind, *source, False))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _find(texts: pa.Array) -> dict[str, pa.Array]:
    found = [[dict(zip(("kind", "start", "end", "plain"), x, strict=True)) for x in find_personal_data(text.as_py() or "")] for text in texts]
    return {"spans": pa.array(found, pa.list_(_SPAN))}


def personal_data(docs: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Each row's doc_id and the ``spans`` of e-mail and IP addresses, card and phone numbers in its text.

    Spans count characters, the end excluded; ``plain`` is false for disguised
    ones. A null or empty text has none. Columns named in ``carry`` come back
    in the struct ``row``.
    """
    return map_texts(docs, _find, f"spans {SPANS}", carry)


def masked(text: Column, spans: Column) -> Column:
    """The text with each identifier replaced by its kind in angle brackets; overlapping ones go together, under the first one's kind."""
    start = F.struct(F.lit(0).alias("reach"), F.lit("").alias("out"))

    def put(s: Column, x: Column) -> Column:
        new = F.concat(s["out"], F.substring(text, s["reach"] + 1, F.greatest(F.lit(0), x["start"] - s["reach"])), F.when(x["start"] >= s["reach"], F.concat(F.lit("<"), x["kind"], F.lit(">"))).otherwise(""))
        return F.struct(F.greatest(s["reach"], x["end"]).alias("reach"), new.alias("out"))

    done = F.aggregate(spans, start, put, lambda s: F.concat(s["out"], F.substring(text, s["reach"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
