"""Replace personal data with keyed pseudonyms of the same format.

Card numbers that pass their check digit, telephone numbers, social-security
numbers, network addresses, e-mail names and real calendar dates are each
permuted within their own format by a keyed Feistel network: half of the
value is shifted by a keyed hash of the other half, in turn. The permutation
depends on the key and the value alone, so equal values stay linked across
documents and different ones stay apart. Cards and telephone numbers are
permuted by their digits, which makes every notation of a number read as the
same new one. All of it is DataFrame code.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
# The last digits of a telephone number, which are permuted. Country and area code stay, as not every notation has them.
SUBSCRIBER = 7

# Digits that stand alone, neither part of a longer number nor of a word.
_ALONE, _END = r"(?<![\w.+-])", r"(?![\w])"
# One more digit of an international number, which may follow a separator or stand in brackets.
_NEXT = r"(?:[ .-]?\(?\d\)?)"
# A telephone number is not the start of a longer number written with dashes, such as a card's.
_HUNG_UP = r"(?!\w|-\d)"
# Numbers with an area code set off, then international ones of 7 to 15 digits (11 after +1), then national ones in
# groups set off by spaces: 10 digits, or 9 to 11 that start with 0.
_PHONES = (r"(?:\+?\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3,4}[ .-]?\d{4}" + _HUNG_UP,
           r"\+(?:1" + _NEXT + r"{10}|[2-9]" + _NEXT + r"{6,14})" + _HUNG_UP,
           r"(?:1 )?\d{3} \d{3} \d{4}" + _HUNG_UP,
           r"(?=\d{2,5} \d{2})0\d(?: ?\d){7,9}" + _HUNG_UP)
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "date": _ALONE + r"(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})" + _END,
    "address": _ALONE + r"\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "social": _ALONE + r"\d{3}-\d{2}-\d{4}" + _END,
    "phone": _ALONE + "(?:" + "|".join(_PHONES) + ")",
    "card": _ALONE + r"(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7})" + _END,
}
# The group that repeats a card's separator is the only one, so it is number 1 here too.
ANY = "|".join(PATTERNS.values())

# Dates are permuted among the 250 * 292 days from 1900-01-01 on.
_FIRST_DAY, _DAY_ROWS, _DAY_COLUMNS = "1900-01-01", 250, 292
_MONTH_FIRST = "MM/dd/yyyy"


def keyed_number(key: str, turn: int, value: F.Column, i: F.Column | int = 0) -> F.Column:
    """The ``i``-th number from 0 to 65535 that the key and a value determine."""
    block = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(turn)), value, (F.lit(i) / 16).cast("int").cast("string")), 256)
    return F.conv(F.substring(block, (F.lit(i) % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _shifted(text: F.Column, by: F.Column, key: str, turn: int) -> F.Column:
    """Move every letter and digit of ``text`` within its own class by numbers that ``by`` determines."""

    def move(c, i):
        n, code = keyed_number(key, turn, by, i), F.ascii(c)
        rolled = lambda first, many: F.char(F.lit(first) + (code - first + n) % many)
        return (F.when(code.between(48, 57), rolled(48, 10)).when(code.between(97, 122), rolled(97, 26))
                .when(code.between(65, 90), rolled(65, 26)).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), move), "")


def _turns(start: F.Column, turn) -> F.Column:
    """Apply ``turn(value, i)`` for every round; each value is computed once, however often it is used."""
    for i in range(ROUNDS):
        start = F.element_at(F.transform(F.array(start), lambda value: turn(value, i)), 1)
    return start


def permuted(text: F.Column, key: str) -> F.Column:
    """Permute the letters and digits of a value; all other characters stay where they are."""
    half = (F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    done = _turns(halves, lambda v, i: F.struct(v["b"].alias("a"), _shifted(v["a"], v["b"], key, i).alias("b")))
    return F.array_join(F.transform(F.array(done), lambda v: F.concat(v["a"], v["b"])), "")


def check_sum(digits: F.Column) -> F.Column:
    """The Luhn sum of a digit string, modulo 10; 0 for a valid card number."""
    n = F.length(digits)

    def add(total, i):
        d = F.substring(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10


def _digits(text: F.Column) -> F.Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _written(form: F.Column, digits: F.Column) -> F.Column:
    """``form`` with its digits replaced, in order, by those of ``digits``."""

    def add(done, c):
        is_digit = c.between("0", "9")
        return F.struct(F.concat(done["text"], F.when(is_digit, F.substring(digits, done["next"], F.lit(1))).otherwise(c)).alias("text"),
                        (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), add, lambda done: done["text"])


def _date(text: F.Column, form: F.Column, key: str) -> F.Column:
    first = F.lit(_FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_timestamp(text, form).cast("date"), first)

    def turn(v, i):
        moved = lambda own, other, many: (v[own] + keyed_number(key, i, v[other].cast("string"))) % many
        return (F.struct(moved("a", "b", _DAY_ROWS).alias("a"), v["b"].alias("b")) if i % 2 == 0
                else F.struct(v["a"].alias("a"), moved("b", "a", _DAY_COLUMNS).alias("b")))

    def permute(day):
        start = F.struct((day / _DAY_COLUMNS).cast("int").alias("a"), (day % _DAY_COLUMNS).alias("b"))
        return F.element_at(F.transform(F.array(_turns(start, turn)), lambda v: v["a"] * _DAY_COLUMNS + v["b"]), 1)

    # Month-first dates are permuted on until the new one cannot be read day-first either; else two values could meet.
    again = F.when(form == _MONTH_FIRST, F.sequence(F.lit(1), F.lit(64))).otherwise(F.array().cast("array<int>"))
    new = F.aggregate(again, permute(day), lambda d, _: F.when(F.dayofmonth(F.date_add(first, d)) <= 12, permute(d)).otherwise(d))
    inside = day.between(0, _DAY_ROWS * _DAY_COLUMNS - 1)
    return F.when(inside, F.call_function("date_format", F.date_add(first, new), form))


def _address(text: F.Column, key: str) -> F.Column:
    """Permute the four numbers of a network address among 0 to 255."""

    def turn(p, i):
        seen = F.concat_ws(".", p[2].cast("string"), p[3].cast("string"))
        return F.array(p[2], p[3], *[(p[j] + keyed_number(key, i, seen, j)) % 256 for j in (0, 1)])

    parts = _turns(F.transform(F.split(text, r"\."), lambda p: p.cast("int")), turn)
    return F.array_join(F.transform(parts, lambda p: p.cast("string")), ".")


def pseudonym(found: F.Column, key: str) -> F.Column:
    """The kind and the pseudonym of a matched text; the latter is null when the value does not hold up."""
    at, size = F.instr(found, "@"), F.length(found)
    slashed = F.when(F.try_to_timestamp(found, F.lit("dd/MM/yyyy")).isNull(), _MONTH_FIRST).otherwise("dd/MM/yyyy")
    date_form = (F.when(found.rlike(r"^\d{4}-\d{2}-\d{2}$"), "yyyy-MM-dd").when(found.rlike(r"^\d{2}/\d{2}/\d{4}$"), slashed)
                 .when(found.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), "dd.MM.yyyy"))
    kind = F.when(at > 0, "email").when(date_form.isNotNull(), "date")
    for name in ("address", "social", "phone"):
        kind = kind.when(found.rlike(f"^(?:{PATTERNS[name]})$"), name)
    # E-mails keep their domain, and a card's last digit follows from the others.
    digits = _digits(found)
    area = F.length(digits) - SUBSCRIBER
    value = (F.when(at > 0, F.substring(found, F.lit(1), at - 1)).when(kind.isNull(), F.substring(digits, F.lit(1), F.length(digits) - 1))
             .when(kind == "phone", F.substring(digits, area + 1, F.lit(SUBSCRIBER))).otherwise(found))

    def changed(v):
        check = (10 - check_sum(F.concat(v["text"], F.lit("0")))) % 10
        return (F.when(v["kind"] == "email", F.concat(v["text"], F.substring(found, at, size)))
                .when(v["kind"] == "date", _date(found, date_form, key))
                .when(v["kind"] == "address", F.when(F.forall(F.split(found, r"\."), lambda p: p.cast("int") <= 255), _address(found, key)))
                .when(v["kind"] == "card", F.when(check_sum(digits) == 0, _written(found, F.concat(v["text"], check.cast("string")))))
                .when(v["kind"] == "phone", _written(found, F.concat(F.substring(digits, F.lit(1), area), v["text"])))
                .otherwise(v["text"]))

    start = F.struct(F.coalesce(kind, F.lit("card")).alias("kind"),
                     permuted(value, key).alias("text"))
    return F.element_at(F.transform(F.array(start), lambda v: F.struct(v["kind"].alias("kind"), changed(v).alias("text"))), 1)


def pseudonymise(docs: DataFrame, key: str | None = None, *, text: str = "text", kinds: str | None = None) -> DataFrame:
    """Replace personal data in ``text`` and leave everything else as it is.

    Whoever has the ``key`` can undo the pseudonyms, so there is no standard
    one: without a key a random one is made and forgotten. Values are then
    linked within this result, but not with those of another call.

    Values that only look like personal data stay: card numbers with a wrong
    check digit, days that no calendar has or that lie outside 1900 to 2099,
    addresses with a number over 255. Slashed dates are read day-first, and
    month-first where that gives no day. Null texts stay null and empty ones
    empty. ``kinds`` names a column to add (or replace) with the kind of every
    replaced value in text order. Rows never leave their partition.
    """
    key = key or secrets.token_hex(32)
    whole = F.col(f"`{text}`")
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), whole.alias("body"))
    row = row.withColumn("found", F.regexp_extract_all("body", F.lit(ANY), F.lit(0)))
    row = row.withColumn("new", F.when(F.size("found") > 0, F.transform("found", lambda m: pseudonym(m, key))))
    gaps = F.split("body", ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(gaps, F.zip_with("found", "new", lambda m, n: F.coalesce(n["text"], m)),
                                               lambda g, m: F.array(g, F.coalesce(m, F.lit(""))))), "")
    row = row.withColumn("body", F.when(F.col("new").isNull(), F.col("body")).otherwise(joined))
    out = [F.col("body").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != kinds]
    if kinds:
        replaced = F.transform(F.filter("new", lambda n: n["text"].isNotNull()), lambda n: n["kind"])
        out.append(F.coalesce(replaced, F.array().cast("array<string>")).alias(kinds))
    return row.select(*out)


def pseudonymised_documents(spark, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, and how many values of each kind that were."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    done = pseudonymise(docs, key, kinds="kinds")
    many = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    return done.select("doc_id", "text", *[many(kind) for kind in PATTERNS])
