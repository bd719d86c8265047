"""Replaces personal numbers, addresses and dates by pseudonyms of the same format.

Each value is read as a row of digits in its own number system (decimal
digits, letters, address bytes, a day within a span of years) and permuted by
a keyed Feistel network, so one value has one pseudonym everywhere, two values
never share one, and the key holder can turn it back. Recognised are:

- card and account numbers of 13 to 19 digits with a valid check digit, which
  stays valid, in one piece or in the groups that cards show (as 4-4-4-4, 4-6-5
  or 6-13) with single spaces or hyphens between them;
- bank accounts (IBAN) of their country's length with valid check digits, which
  stay valid; the country and all other letters stay;
- US social security numbers with hyphens, outside the ranges that are never issued;
- telephone numbers with a country code, which stays, with or without separators;
- national telephone numbers written as (415) 555-2671, 415-555-2671 or 415.555.2671;
- other national numbers, as 415 555 2671 or with a leading 0, which stays, if a
  word such as "tel" or "call" stands shortly before them on the same line;
- e-mail addresses, whose domain stays;
- IPv4 addresses, and IPv6 addresses of at least three groups;
- hexadecimal secrets of 32 to 64 digits;
- dates from 1901 to 2096, as 2026-11-30, 30.11.2026, 11/30/2026 or 30/11/2026;
  with slashes the month comes first unless that gives no date.

Only the digits of cards, accounts and telephone numbers are permuted, so a number
has one pseudonym however it is grouped. Numbers that fail their check and all other
text stay as they are. What counts as a value depends on nothing that a pseudonym
changes, or values could not be found again to turn them back. A null text
stays null; every row and column is kept, repeated rows alike; an empty table
gives an empty table.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.tables import load_table

ROUNDS = 8
KEY_SETTING = "spark.linkrank.pseudonymKey"

DIGITS, HEX_DIGITS = "0123456789", "0123456789abcdef"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = rf"(?<![\d.]){_BYTE}(?:\.{_BYTE}){{3}}(?!\.?\d)"
#: Country codes; none is the beginning of another.
_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PHONE = (
    r"\+(?:1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|\d{8,15}(?!\d)"
    r"|(?=\d(?:[ ./()-]{0,2}\d){6})\d{1,3}(?:[ ./-]?\(\d{1,5}\)[ ./-]?|[ ./-])\d{1,12}(?:[ ./-]\d{2,8}){0,4}(?!\d))"
)
_AMERICAN = r"(?:\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|(?<![\p{L}\d.-])\d{3}(?<dash>[.-])\d{3}\k<dash>\d{4})(?![\p{L}\d]|-\d)"
_SPACED = r"(?<![\p{L}\d.])\d{3} \d{3} \d{4}(?![\p{L}\d])"
_TRUNK = (
    r"(?:\(0\d{1,4}\)[ -]?\d{3,8}(?:[ -]\d{2,6}){0,2}|(?<![\p{L}\d.,:/-])(?:0\d(?<pair>[ .-])\d\d(?:\k<pair>\d\d){3}"
    r"|0\d{2,4}(?: ?[/-] ?| )\d{3,8}(?:[ -]\d{2,6}){0,2}|0\d{9,11}))(?![\p{L}\d])"
)
#: Beginnings of words that announce a telephone number, in English, German, French and Spanish.
PHONE_WORDS = (
    "tel", "tél", "phone", "call", "fax", "mobil", "móvil", "cell", "whatsapp", "sms", "hotline",
    "fon", "handy", "ruf", "anruf", "appel", "portable", "llam",
)
_AFTER_WORD = rf"(?=[(\d])(?<=(?<!\p{{L}})(?iu:{'|'.join(PHONE_WORDS)})[^\n@]{{0,24}})"
_NATIONAL = rf"{_AFTER_WORD}(?:{_SPACED}|{_TRUNK})"
_GROUPS = (
    r"\d{4}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{4}(?!\d)(?:\k<gap>\d{1,4}(?![ ./-]?\d|[\p{L}@]))?"
    r"|\d{4}\k<gap>\d{4}\k<gap>\d{1,3}|\d{4}\k<gap>\d{5}|\d{5}\k<gap>\d{6}|\d{6}\k<gap>\d{4,5})|\d{6}[ -]\d{13}"
)
CARD = rf"(?<![\d.])(?:\d{{13,19}}|{_GROUPS})(?!\d)"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
DATE = r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\d)"
SOCIAL = r"(?<![\p{L}\d.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{L}\d]|[.-]\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = (
    rf"(?<![\p{{L}}\d:.])(?=[A-Fa-f:]*\d)(?:{_HEX}(?::{_HEX}){{7}}"
    rf"|(?=[\dA-Fa-f:]*::)(?![\dA-Fa-f:]*::[\dA-Fa-f:]*::){_HEX}(?:::?{_HEX}){{2,6}})(?![\p{{L}}\d:])"
)
#: Lengths of bank account numbers (IBAN) with the countries that use them.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS", 23: "AE GI IL IQ", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT",
}
ACCOUNT = (
    r"(?<![\p{L}\d])(?:"
    + "|".join(rf"(?:{names.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in ACCOUNT_LENGTHS.items())
    + r")(?![\p{L}\d])"
)
PERSONAL = "|".join((EMAIL, ADDRESS, LONG_ADDRESS, PHONE, SECRET, DATE, SOCIAL, ACCOUNT, CARD, _AMERICAN, _NATIONAL))

#: Days from 1901-01-01 to 2096-12-31, as the product of the two digits of a day.
FIRST_DAY, DAY_SHAPE = "1901-01-01", (147, 487)


def feistel(digits: Column, key: str, kind: str, reverse: bool = False) -> Column:
    """Permutes an array of ``(v, m)`` structs: each value ``v`` stays below its ``m``.

    In turns, one half's values are shifted by a keyed digest of the other half.
    """

    def turn(state: Column, r: Column) -> Column:
        half = (F.size(state) / 2).cast("int")
        odd = r % 2 == 1
        other = F.when(odd, F.slice(state, 1, half)).otherwise(F.slice(state, half + 1, F.size(state) - half))
        seen = F.concat_ws(",", F.transform(other, lambda d: d["v"].cast("string")))

        def shift(digit: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), r.cast("string"), i.cast("string"), seen), 256)
            by = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
            moved = F.pmod(digit["v"] - by if reverse else digit["v"] + by, digit["m"])
            return F.when((digit["m"] > 1) & ((i >= half) == odd), F.struct(moved.alias("v"), digit["m"].alias("m"))).otherwise(digit)

        return F.transform(state, shift)

    order = list(range(ROUNDS))[:: -1 if reverse else 1]
    return F.aggregate(F.array(*map(F.lit, order)), digits, turn)


def _digit(value: Column, base: Column | int) -> Column:
    base = F.lit(base) if isinstance(base, int) else base
    return F.struct(value.cast("long").alias("v"), base.cast("long").alias("m"))


def _alphabet(char: Column) -> Column:
    found = F.when(char.between("0", "9"), DIGITS).when(char.between("a", "z"), LOWER)
    return found.when(char.between("A", "Z"), UPPER).otherwise(char)


def _hex_alphabet(char: Column) -> Column:
    found = F.when(char.between("0", "9"), DIGITS).when(char.between("a", "f"), LOWER[:6])
    return found.when(char.between("A", "F"), UPPER[:6]).otherwise(char)


def _characters(text: Column, key: str, kind: str, reverse: bool) -> Column:
    """Permutes letters and digits among their like; other characters stay."""
    chars = F.split(text, "")
    of = _hex_alphabet if kind == "long address" else _alphabet
    if kind == "secret":
        of = lambda char: F.when(text.rlike("[A-F]"), HEX_DIGITS.upper()).otherwise(HEX_DIGITS)
    read = lambda char: _digit(F.position(char, of(char)) - 1, F.length(of(char)))
    moved = feistel(F.transform(chars, read), key, kind, reverse)
    return F.array_join(F.zip_with(chars, moved, lambda c, d: F.substr(of(c), d["v"] + 1, F.lit(1))), "")


def check_digit(digits: Column) -> Column:
    """The last digit that makes a number of these leading digits valid (Luhn)."""

    def part(char: Column, i: Column) -> Column:
        digit = char.cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.transform(F.split(digits, ""), part), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def _digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order; separators stay."""
    place = lambda done, char, new: F.when(char.between("0", "9"), F.substr(new, F.length(_digits_of(done)) + 1, F.lit(1))).otherwise(char)
    fill = lambda new: F.aggregate(F.split(text, ""), F.lit(""), lambda done, char: F.concat(done, place(done, char, new)))
    return F.get(F.transform(F.array(digits), fill), F.lit(0))


def _phone(text: Column, key: str, reverse: bool) -> Column:
    kept = F.regexp_extract(text, rf"^(?:{_CODE}|(?!(?:{_AMERICAN}|{_SPACED})$)\(?0)", 0)
    rest = F.substr(text, F.length(kept) + 1)
    return F.concat(kept, _with_digits(rest, _characters(_digits_of(rest), key, "phone", reverse)))


def _card(text: Column, key: str, reverse: bool) -> Column:
    """Permutes the first valid card number in ``text``.

    A fifth group may belong to the card, follow it or, with four digits, make
    the first group a number of its own. The permutation is repeated until the
    result is read in the same way, so that it can be turned back.
    """
    size = F.length(text)
    span = lambda first, length: F.struct(first.cast("int").alias("first"), length.cast("int").alias("size"))
    whole, front, back = span(F.lit(1), size), span(F.lit(1), F.lit(19)), span(size - 18, F.lit(19))
    spans = F.when(size == 24, F.array(front, back)).when(size > 20, F.array(front, whole)).otherwise(F.array(whole))
    part = lambda value, at: F.substr(value, at["first"], at["size"])

    def valid(digits: Column) -> Column:
        return check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.substr(digits, F.length(digits), F.lit(1))

    def read(value: Column) -> Column:
        return F.get(F.filter(spans, lambda at: valid(_digits_of(part(value, at)))), F.lit(0))

    def move(value: Column, at: Column) -> Column:
        digits = _digits_of(part(value, at))
        leading = _characters(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card", reverse)
        full = F.get(F.transform(F.array(leading), lambda new: F.concat(new, check_digit(new))), F.lit(0))
        after = F.substr(value, at["first"] + at["size"])
        return F.concat(F.substr(value, F.lit(1), at["first"] - 1), _with_digits(part(value, at), full), after)

    def walk(at: Column) -> Column:
        turns = F.when(size > 20, F.sequence(F.lit(1), F.lit(40))).otherwise(F.array(F.lit(1)))
        return F.aggregate(turns, text, lambda value, turn: F.when((turn == 1) | (read(value) != at), move(value, at)).otherwise(value))

    return F.coalesce(F.get(F.transform(F.array(read(text)), lambda at: F.when(at.isNotNull(), walk(at))), F.lit(0)), text)


def account_check(text: Column) -> Column:
    """The two check digits that make a bank account number (IBAN) without spaces valid."""
    moved = F.concat(F.substr(text, F.lit(5)), F.substr(text, F.lit(1), F.lit(2)))
    letter = lambda char: F.ascii(char) - 55

    def add(rest: Column, char: Column) -> Column:
        return F.when(char.between("0", "9"), rest * 10 + F.ascii(char) - 48).otherwise(rest * 100 + letter(char)) % 97

    rest = F.aggregate(F.split(moved, ""), F.lit(0), add)
    return F.lpad((98 - rest * 100 % 97).cast("string"), 2, "0")


def _account(text: Column, key: str, reverse: bool) -> Column:
    """Permutes the digits after the check digits, if those are right, and renews them."""
    plain = lambda value: F.replace(value, F.lit(" "), F.lit(""))
    kept = F.length(F.regexp_extract(text, r"^..\d\d", 0))
    rest = F.substr(text, kept + 1)
    moved = F.concat(F.substr(text, F.lit(1), kept), _with_digits(rest, _characters(_digits_of(rest), key, "account", reverse)))
    renew = lambda new: F.concat(F.substr(new, F.lit(1), F.lit(2)), account_check(plain(new)), F.substr(new, F.lit(5)))
    valid = F.substr(text, F.lit(3), F.lit(2)) == account_check(plain(text))
    return F.when(valid, F.get(F.transform(F.array(moved), renew), F.lit(0))).otherwise(text)


def _social(text: Column, key: str, reverse: bool) -> Column:
    """Permutes the issued numbers: areas 001 to 899 without 666, groups and serials from 1."""
    area, group, serial = (F.split_part(text, F.lit("-"), F.lit(k)).cast("int") for k in (1, 2, 3))
    parts = F.array(_digit(area - F.when(area > 666, 2).otherwise(1), 898), _digit(group - 1, 99), _digit(serial - 1, 9999))

    def show(new: Column) -> Column:
        area = new[0]["v"] + F.when(new[0]["v"] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, new[1]["v"] + 1, new[2]["v"] + 1)

    return F.get(F.transform(F.array(feistel(parts, key, "social", reverse)), show), F.lit(0))


def _address(text: Column, key: str, reverse: bool) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda part: _digit(part, 256))
    return F.array_join(F.transform(feistel(parts, key, "address", reverse), lambda d: d["v"].cast("string")), ".")


def _date(text: Column, key: str, reverse: bool) -> Column:
    """Permutes the days of all years; a date with the day before a slash is moved until its day is above 12 again."""
    at = lambda first, size: F.substring(text, first, size)
    day_first = text.contains("/") & (at(1, 2) > "12")
    iso = F.when(text.contains(".") | day_first, F.concat_ws("-", at(7, 4), at(4, 2), at(1, 2)))
    iso = iso.when(text.contains("/"), F.concat_ws("-", at(7, 4), at(1, 2), at(4, 2))).otherwise(text)
    start = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(iso.try_cast("date"), start)

    def move(number: Column) -> Column:
        parts = F.array(_digit(F.floor(number / DAY_SHAPE[1]), DAY_SHAPE[0]), _digit(number % DAY_SHAPE[1], DAY_SHAPE[1]))
        return F.aggregate(feistel(parts, key, "date", reverse), F.lit(0).cast("long"), lambda n, d: n * DAY_SHAPE[1] + d["v"]).cast("int")

    turns = F.when(day_first, F.sequence(F.lit(1), F.lit(60))).otherwise(F.array(F.lit(1)))
    again = lambda number, turn: (turn == 1) | (F.day(F.date_add(start, number)) <= 12)
    number = F.aggregate(turns, day, lambda number, turn: F.when(again(number, turn), move(number)).otherwise(number))
    moved = F.date_add(start, number)
    shown = F.when(text.contains("."), F.date_format(moved, "dd.MM.yyyy")).when(day_first, F.date_format(moved, "dd/MM/yyyy"))
    shown = shown.when(text.contains("/"), F.date_format(moved, "MM/dd/yyyy")).otherwise(F.date_format(moved, "yyyy-MM-dd"))
    return F.when(day.between(0, DAY_SHAPE[0] * DAY_SHAPE[1] - 1), shown).otherwise(text)


def _pseudonym(value: Column, key: str, reverse: bool) -> Column:
    name = F.substring_index(value, "@", 1)
    found = F.when(value.contains("@"), F.concat(_characters(name, key, "email", reverse), F.substr(value, F.length(name) + 1)))
    found = found.when(value.startswith("+"), _phone(value, key, reverse))
    found = found.when(value.rlike(rf"^{DATE}$"), _date(value, key, reverse))
    found = found.when(value.rlike(rf"^{ADDRESS}$"), _address(value, key, reverse))
    found = found.when(value.rlike(rf"^{LONG_ADDRESS}$"), _characters(value, key, "long address", reverse))
    found = found.when(value.rlike(rf"^{SOCIAL}$"), _social(value, key, reverse))
    found = found.when(value.rlike(rf"^{ACCOUNT}$"), _account(value, key, reverse))
    found = found.when(F.length(value) >= 32, _characters(value, key, "secret", reverse))
    found = found.when(value.rlike(rf"^{CARD}$"), _card(value, key, reverse))
    return found.otherwise(_phone(value, key, reverse))


def pseudonymize(docs: DataFrame, key: str, column: str = "text", reverse: bool = False) -> DataFrame:
    """``docs`` with every personal value in ``column`` replaced; ``reverse`` restores them."""
    text = F.col(column)
    values = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), 0), lambda v: _pseudonym(v, key, reverse))
    between = F.split(text, PERSONAL, -1)
    joined = F.array_join(F.zip_with(between, values, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(column, F.when(text.rlike("[0-9@]") & text.rlike(PERSONAL), joined).otherwise(text))


def session_key(spark: SparkSession) -> str:
    """The key in ``spark.linkrank.pseudonymKey``.

    Without one, a random key is set for the rest of the session: nobody can turn
    its pseudonyms back later, and other sessions give other pseudonyms.
    """
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymized_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """All ``documents`` with pseudonyms, under the session's key."""
    return pseudonymize(load_table(spark, table_dir, "documents"), session_key(spark))
