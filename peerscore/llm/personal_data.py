"""Personal data in texts, as spans with scores, in built-in functions only.

Regular expressions propose spans, checksums confirm them (Luhn for card numbers,
the remainder by 97 for bank accounts), and words just before them raise the score. A span
counts from a score of ``MIN_SCORE``. E-mail and IP addresses, card numbers and
phone numbers that pass their own tests always reach it; bank accounts need their
checksum, social security numbers a word that names them.

A text is prepared before it is searched: separators that join two parts of a number
or of a domain become one control character. The patterns then need no repeated
groups, which would overflow the stack on very long runs, and texts without any
candidate become empty and cost nothing more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOIN = "\x01"
MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
RUN = 200
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
LOCAL = f"A-Za-z0-9._%+{JOIN}-"
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Length of a bank account number by country.
ACCOUNT_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
ACCOUNT = "|".join(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_COUNTRIES.items())

# Which texts may hold a kind, what joins its parts, and its pattern once they are joined.
CANDIDATE = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": "[0-9](?:[ -]?[0-9]){13}",
    "phone": r"\+[0-9]",
    "iban": "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
    "ssn": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
}
JOINT = {
    "email": r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])",
    "card": "(?<=[0-9])[ -](?=[0-9])",
}
PATTERN = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++{JOIN}[A-Za-z0-9{JOIN}-]*+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": f"[0-9][0-9{JOIN}]++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": f"(?<![A-Za-z0-9])(?:{ACCOUNT})(?![A-Za-z0-9])",
    "ssn": "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# Words that name a kind of data, in lower case.
CONTEXT = {
    "email": "mail|contact",
    "ip": r"\bip\b|address|server|host",
    "card": "card|visa|payment",
    "phone": "phone|call|mobile|fax",
    "iban": "iban|account|bank",
    "ssn": r"\bssn\b|social security",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn test."""

    def value(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    total = F.aggregate(F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), value), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def _mod97(account: Column) -> Column:
    """Whether a bank account number leaves 1 when divided by 97, its first four characters moved last."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + letter) % 97

    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step) == 1


def _valid(kind: str, value: Column) -> Column:
    """Whether a proposed span passes the test of its kind."""
    if kind == "ip":
        return value.rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$")
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(14, 19) & F.when(F.length(digits).between(14, 19), _luhn(digits))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return _mod97(value) if kind == "iban" else F.lit(True)


def _prepared(text: Column, kind: str) -> Column:
    """The text with joined parts, of the same length; empty if it can't hold this kind."""
    out = F.translate(text, JOIN, "\x02") if kind in JOINT else text
    out = F.regexp_replace(out, JOINT[kind], JOIN) if kind in JOINT else out
    found = F.contains(text, F.lit("@")) if kind == "email" else text.rlike(CANDIDATE[kind])
    return F.when(found, out).otherwise("")


def _proposed(prepared: Column, kind: str) -> Column:
    """All matches from left to right: structs (start, end, value, before), counted in characters, end exclusive.

    A split by the same pattern gives the text between the matches, whose lengths
    add up to their places. Sums run within runs of ``RUN`` matches and then over
    the runs, since an array that grows with every match is copied each time.
    """
    pattern = F.lit(PATTERN[kind])
    pairs = F.arrays_zip(
        F.split(prepared, pattern, -1).alias("gap"), F.regexp_extract_all(prepared, pattern, F.lit(0)).alias("value")
    )

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = _last(F.concat(state["tail"], _last(pair["gap"])))
        spans = F.array_append(state["spans"], _span(start, end, pair["value"], before))
        return F.struct(end.alias("at"), spans.alias("spans"), _last(F.concat(before, pair["value"])).alias("tail"))

    def within_run(found: Column, i: Column) -> Column:
        none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
        # Every match has a character, so as many matches as the context has characters reach far enough back.
        earlier = F.slice(found, i * RUN + 1 - CONTEXT_CHARACTERS, F.lit(CONTEXT_CHARACTERS))
        tail = F.array_join(F.transform(earlier, lambda p: F.concat(_last(p["gap"]), _last(p["value"]))), "")
        tail = F.when(i > 0, _last(tail)).otherwise("")
        zero = F.struct(F.lit(0).alias("at"), none.alias("spans"), tail.alias("tail"))
        return F.aggregate(F.slice(found, i * RUN + 1, F.lit(RUN)), zero, add)

    def run_starts(runs: Column) -> Column:
        zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

        def step(state: Column, run: Column) -> Column:
            starts = F.array_append(state["starts"], state["at"])
            return F.struct((state["at"] + run["at"]).alias("at"), starts.alias("starts"))

        return F.aggregate(runs, zero, step, lambda state: state["starts"])

    def moved(run: Column, by: Column) -> Column:
        return F.transform(run["spans"], lambda s: _span(s["start"] + by, s["end"] + by, s["value"], s["before"]))

    found = F.filter(pairs, lambda p: p["value"].isNotNull())

    def in_runs(f: Column) -> Column:
        last = F.floor(F.size(f) / RUN).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: within_run(f, i))

    runs = _with(found, in_runs)
    return _with(runs, lambda r: F.flatten(F.zip_with(r, run_starts(r), moved)))


def _last(text: Column) -> Column:
    """The end of a text, as long as the context of a match."""
    return F.substring(text, -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)


def _span(start: Column, end: Column, value: Column, before: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), value.alias("value"), before.alias("before"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _scored(proposed: Column, kind: str) -> Column:
    """Confirmed spans of a kind: structs (start, rank of the kind, end, kind, score)."""
    rank = KINDS.index(kind)
    sure = {"iban": 0.6, "ssn": 0.3}.get(kind, 0.7)

    def score(s: Column) -> Column:
        return F.struct(
            s["start"].alias("start"),
            F.lit(rank).alias("rank"),
            s["end"].alias("end"),
            F.lit(kind).alias("kind"),
            F.when(F.lower(s["before"]).rlike(CONTEXT[kind]), sure + 0.3).otherwise(sure).alias("score"),
        )

    confirmed = F.filter(proposed, lambda s: _valid(kind, s["value"]))
    return F.filter(F.transform(confirmed, score), lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(table: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: array of (start, rank, end, kind, score), by start and then by the order of ``KINDS``.

    Positions count characters; ``end`` is exclusive. Matches of one kind don't
    overlap; a failed match is dropped and not tried again from inside. A null or
    empty text has an empty array. Other columns are kept, but for one named ``spans``.
    """
    own = [c for c in table.columns if c != "spans"]
    rows = table.select(*own, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.select("*", *[_prepared(F.col("_text"), k).alias(f"_{k}_text") for k in KINDS])
    rows = rows.select(*own, *[_proposed(F.col(f"_{k}_text"), k).alias(f"_{k}") for k in KINDS])
    found = F.concat(*[_scored(F.col(f"_{k}"), k) for k in KINDS])
    return rows.select(*own, F.array_sort(found).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
