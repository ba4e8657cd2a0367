"""Personal data in texts, also behind disguises, with exact source positions.

Plain e-mail addresses, IP addresses, payment cards and phone numbers are
found in the text as it stands.  A second look reads a normalised copy, in
which look-alike letters of other scripts, spelled digits and written-out
``at`` and ``dot`` are replaced.  Each replacement records where it stood, so
a span found in the copy maps back to the characters of the source.

All positions count code points; the end is exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Digit runs match from their first digit only, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Letters of other scripts that look like the Latin letter or digit below them.
_LOOKALIKES = (
    "АВЕЅІЈКМНОРСТХУаеіјорсухѕԁһ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABESIJKMHOPCTXYaeijopcyxsdh" "ABEZHIKMNOPTYXo",
)
HOMOGLYPHS = str.maketrans(*_LOOKALIKES) | {
    full: full - 0xFEE0 for full in range(0xFF01, 0xFF5F)  # full-width forms of ASCII
}
_STRANGE = re.compile("[" + _LOOKALIKES[0] + "！-～]")
_NUMBERS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_NUMBER = "(?:" + "|".join(_NUMBERS) + ")"
_OPEN, _CLOSE = r" ?[(\[{<] ?", r" ?[)\]}>] ?"
_AT = rf"(?:{_OPEN}(?:at|@){_CLOSE})"
_DOT = rf"(?:{_OPEN}(?:dot|\.){_CLOSE}| dot |_dot_)"
# At least three spelled digits in a row, else "one" and "two" are plain words.
_SPELLED = re.compile(rf"\b{_NUMBER}\b(?:(?:[ .()-]{{1,3}}|{_DOT}){_NUMBER}\b){{2,}}+", re.I)
_ONE_SPELLED = re.compile(_NUMBER, re.I)
_INSIDE_NUMBER = re.compile("(?<=[0-9])[ -](?=[0-9])")
_NAME = r"[A-Za-z0-9_%+-]"
# A bare " at " or "_at_" counts only before a name with a written-out dot and a usual ending.
_ENDINGS = "(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|us|ca)"
_DISGUISED_AT = re.compile(
    rf"(?<={_NAME})(?:{_AT}|(?: at |_at_)(?={_NAME}{{1,63}}(?:{_DOT}{_NAME}{{1,63}}){{0,3}}?{_DOT}{_ENDINGS}\b))(?={_NAME})", re.I
)
_DISGUISED_DOT = re.compile(rf"(?<={_NAME}){_DOT}(?={_NAME})", re.I)
_DOT_IN_NUMBER = re.compile(rf"(?<=[0-9]){_DOT}(?=[0-9])", re.I)
_DISGUISE = re.compile(r"[ _(\[{<](?:at|dot)[ _)\]}>]|[(\[{<] ?[@.] ?[)\]}>]", re.I)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def find_emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, looked for around each ``@`` in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield "email", start, done
        at = text.find("@", done)


def find_plain(text: str) -> list[Span]:
    """Personal data written plainly, leftmost and non-overlapping per kind."""
    spans = list(find_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
            if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


class Rewritten:
    """A text under replacement that knows where its characters came from."""

    def __init__(self, text: str):
        self.text = text
        self.marks = [(0, 0)]  # position here, position in the source; between marks both advance alike
        self.changed = False

    def source(self, position: int, is_end: bool = False) -> int:
        """The source position of a boundary; a replaced stretch maps to its edges."""
        k = bisect_right(self.marks, (position, float("inf"))) - 1
        here, there = self.marks[k]
        if is_end and position == here and k and self.marks[k - 1][0] < here:
            return there
        limit = self.marks[k + 1][1] if k + 1 < len(self.marks) else float("inf")
        return min(there + position - here, limit)

    def replace(self, pattern: re.Pattern, by) -> None:
        pieces, marks, last, length = [], [(0, 0)], 0, 0
        for m in pattern.finditer(self.text):
            new = by(m[0])
            pieces += [self.text[last : m.start()], new]
            marks += self._carried(last, m.start(), length)
            length += m.start() - last
            marks.append((length, self.source(m.start())))
            length += len(new)
            marks.append((length, self.source(m.end(), True)))
            last = m.end()
        if pieces:
            marks += self._carried(last, len(self.text) + 1, length)
            self.text, self.marks, self.changed = "".join(pieces) + self.text[last:], marks, True

    def _carried(self, start: int, end: int, length: int) -> list[tuple[int, int]]:
        """Earlier marks inside a stretch that stays as it is."""
        first = bisect_right(self.marks, (start, float("inf")))
        return [(length + h - start, t) for h, t in self.marks[first:] if h < end]


def _spelled_digits(words: str) -> str:
    """Digits for number words; dots and brackets between them stay."""
    return _INSIDE_NUMBER.sub("", _ONE_SPELLED.sub(lambda m: str(_NUMBERS.index(m[0].lower())), words))


def find_disguised(text: str) -> list[Span]:
    """Spans that only the normalised copy of the text shows."""
    strange, spelled, written = _STRANGE.search(text), _SPELLED.search(text), _DISGUISE.search(text)
    if not (strange or spelled or written):
        return []
    copy = Rewritten(text.translate(HOMOGLYPHS) if strange else text)
    copy.replace(_SPELLED, _spelled_digits)
    copy.replace(_DISGUISED_AT, lambda _: "@")
    # Without an "@" only numbers can gain from a dot.
    copy.replace(_DISGUISED_DOT if "@" in copy.text else _DOT_IN_NUMBER, lambda _: ".")
    if not (strange or copy.changed):
        return []
    return [(kind, copy.source(start), copy.source(end, True)) for kind, start, end in find_plain(copy.text)]


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: disguised ones join unless a plain one of their kind covers them."""
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    plain = sorted(find_plain(text), key=order)
    # Plain spans of one kind do not overlap, so only the last one to start before a span can cover it.
    kinds = {kind: [s for s in plain if s[0] == kind] for kind in KINDS}
    starts = {kind: [s[1] for s in spans] for kind, spans in kinds.items()}

    def covered(span: Span) -> bool:
        i = bisect_right(starts[span[0]], span[1]) - 1
        return i >= 0 and span[2] <= kinds[span[0]][i][2]

    more = [s for s in find_disguised(text) if not covered(s)]
    return plain, sorted(plain + more, key=order)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, as its kind in brackets."""
    pieces, last = [], 0
    for kind, start, end in spans:
        if start >= last:
            pieces += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join(pieces) + text[last:]


_SPAN = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
]))


@F.pandas_udf(T.StructType([T.StructField("plain", _SPAN), T.StructField("all", _SPAN)]))
def personal_data(texts: pd.Series) -> pd.DataFrame:
    """Per text the plain spans and all spans; none for a NULL or empty text."""
    found = [find_spans(text) if text else ([], []) for text in texts]
    records = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
    return pd.DataFrame({"plain": [records(a) for a, _ in found], "all": [records(b) for _, b in found]})


@F.pandas_udf(T.StringType())
def mask_personal_data(texts: pd.Series) -> pd.Series:
    """Each text with its personal data masked; NULL stays NULL."""
    return pd.Series([text and masked(text, find_spans(text)[1]) for text in texts], dtype=object)


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; ``n_chars``, if there, follows."""
    masks = docs.withColumn("text", mask_personal_data("text"))
    if "n_chars" in docs.columns:
        masks = masks.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masks


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", personal_data("text").alias("found"))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("found.plain", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS],
        F.sha2(joined(F.col("found.plain")), 256).alias("base_sha256"), joined(F.col("found.all")).alias("spans"),
    )
