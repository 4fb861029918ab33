"""Pseudonyms for personal data that keep the format and the links.

Numbers and dates are sent through a keyed permutation of all values of their
format: a card number becomes another valid card number, a date another date.
The same value always gets the same pseudonym, so it stays linked across
documents, and no two values share one. Addresses of mail keep their shape,
with keyed letters and digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.permutation import permuted

FIRST_DATE = "1900-01-01"
DAYS = 73_049  # up to 2099-12-31

_NAME = r"\p{L}\p{N}._%+-"
_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
MAIL = rf"(?<![{_NAME}])[{_NAME}]++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)+"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
ADDRESS = rf"(?<![\d.])(?:{_BYTE}\.){{3}}{_BYTE}(?!\.?\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)"
# All numbers begin with one of these, so at any other character the search tries none of their formats.
NUMBER_START = r"(?=[\d+(])"
# The group in CARD is the only one, so its number holds in the alternation too.
ANY = rf"{MAIL}|{NUMBER_START}(?:{'|'.join([DATE, ADDRESS, SOCIAL, PHONE, CARD])})"


def luhn_sum(digits: Column) -> Column:
    """Sum of the Luhn checksum of a string of digits; valid numbers give a multiple of ten."""
    return F.aggregate(
        F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("total"), F.lit(0).alias("i")),
        lambda s, d: F.struct(
            (s["total"] + F.when(s["i"] % 2 == 0, d.cast("int")).otherwise(
                (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int"))).alias("total"),
            (s["i"] + 1).alias("i")),
        lambda s: s["total"])


def _filled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, one after the other, by ``digits``."""
    return F.aggregate(
        F.split(shape, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("i")),
        lambda s, c: F.struct(
            F.concat(s["out"], F.when(c.rlike(r"\d"), F.substring(digits, s["i"], 1)).otherwise(c)).alias("out"),
            (s["i"] + c.rlike(r"\d").cast("int")).alias("i")),
        lambda s: s["out"])


def pseudonym(value: Column, secret: str) -> Column:
    """The pseudonym of one value of any of the formats; a number that isn't valid stays as it is."""

    def keyed(*parts: Column) -> Column:
        name = F.concat_ws("|", F.lit(secret), *[p.cast("string") for p in parts])
        return F.conv(F.substring(F.sha2(name, 256), 1, 15), 16, 10).cast("long")

    def moved(digits: Column, size: int) -> Column:
        """A number of as many digits, permuted among those."""
        return F.lpad(permuted(digits.cast("long"), 10 ** size, lambda *x: keyed(F.lit(size), *x)).cast("string"), size, "0")

    digits = F.regexp_replace(value, r"\D", "")
    coded = F.sha2(F.concat(F.lit(secret), F.lower(value)), 256)
    letters, numerals = F.translate(coded, "0123456789", "ghijklmnop"), F.translate(coded, "abcdef", "012345")
    mail = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike(r"\p{L}"), F.substring(letters, i % 64 + 1, 1)).when(
        c.rlike(r"\p{N}"), F.substring(numerals, i % 64 + 1, 1)).otherwise(c)), "")
    date = F.date_format(F.date_add(F.to_date(F.lit(FIRST_DATE)), permuted(
        F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.to_date(F.lit(FIRST_DATE))).cast("long"), DAYS,
        lambda *x: keyed(F.lit("date"), *x)).cast("int")), "yyyy-MM-dd")
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p.cast("long"))
    new = permuted(number, 1 << 32, lambda *x: keyed(F.lit("address"), *x))
    address = F.concat_ws(".", *[F.pmod(F.shiftright(new, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])
    # Ten digits of a phone or card number move: the national number, or those before the checksum.
    is_phone = value.rlike(f"^{PHONE}$")
    last = F.length(digits) - F.when(is_phone, 0).otherwise(1)
    changed = F.concat(F.left(digits, last - 10), moved(F.substring(digits, last - 9, F.lit(10)), 10))
    check = F.pmod(-luhn_sum(F.concat(changed, F.lit("0"))), F.lit(10)).cast("string")
    return F.coalesce(
        F.when(value.contains("@"), mail)
        .when(value.rlike(f"^{DATE}$"), date)
        .when(value.rlike(f"^{ADDRESS}$"), address)
        .when(value.rlike(f"^{SOCIAL}$"), _filled(value, moved(digits, 9)))
        .when(is_phone | (luhn_sum(digits) % 10 == 0),
              _filled(value, F.concat(changed, F.when(is_phone, "").otherwise(check)))), value)


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms and add ``n_replaced``, how many values were.

    Found are mail addresses, ISO dates, IPv4 addresses, US social security
    and phone numbers, and card numbers with a valid checksum. A null text
    stays null with none replaced.
    """
    out = docs.withColumn("_found", F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)))
    out = out.withColumn("_new", F.transform("_found", lambda value: pseudonym(value, secret)))
    between = F.split(F.col(text), ANY, -1)
    joined = F.array_join(F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return out.withColumns({
        text: F.when(F.size("_found") > 0, joined).otherwise(F.col(text)),
        "n_replaced": F.coalesce(F.when(F.col("_found").isNotNull(), changed), F.lit(0)).cast("long"),
    }).drop("_found", "_new")
