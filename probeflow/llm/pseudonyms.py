"""Replace personal numbers, dates and names by pseudonyms of the same format.

Numbers and dates are permuted by a keyed Feistel network within their own
domain: a valid card number becomes another valid card number, a date another
date.  Equal values get equal pseudonyms in every document, different ones
never meet, and whoever has the key can undo it.  Mail names and secret tokens
have no such domain; they are replaced by keyed digests.
"""

from __future__ import annotations

import secrets
from functools import cache
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.sources import table_path

ROUNDS = 10
#: Dates of the years 1900 to 2099 are 17 * 4297 days.
FIRST_DAY, DATE_SIDES = "1900-01-01", (17, 4297)

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EDGE, STOP = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
#: Countries by the length of their IBANs.
IBANS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(f"(?:{names})[0-9]{{2}}(?:[ -]?[0-9A-Z]){{{size - 4}}}" for size, names in IBANS.items())
#: Country codes of telephone numbers; all others have three digits.
CALLING = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: Telephone numbers: North American, international, and with a zero before the area code.
PHONES = [
    rf"(?:\+1[ .-]?)?(?:\([0-9]{{3}}\) ?|{EDGE}[0-9]{{3}}[-. ])[0-9]{{3}}[-. ][0-9]{{4}}{STOP}",
    rf"(?<![0-9A-Za-z+])\+[1-9](?:(?:[ .()-]{{0,2}}| ?/ ?)[0-9]){{6,14}}{STOP}",
    rf"(?:\(0[0-9]{{1,4}}\) ?|{EDGE}0[0-9]{{2,4}}(?:[ -]| ?/ ?))[0-9](?:[ -]?[0-9]){{5,10}}{STOP}",
    rf"{EDGE}0[1-9](?:[ .-][0-9]{{2}}){{4}}{STOP}",
]
#: What can be personal, by kind; a check of the value may follow.
PATTERNS = {
    "mail": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": rf"{EDGE}(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{{32,64}}{STOP}",
    "address": rf"(?<![0-9A-Za-z.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9A-Za-z]|\.[0-9])",
    "date": rf"{EDGE}(?:(?:19|20)[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}\.[0-9]{{2}}\.(?:19|20)[0-9]{{2}}){STOP}",
    "iban": rf"{EDGE}(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN}){STOP}",
    "card": rf"{EDGE}(?:[0-9]{{13,19}}|[0-9]{{4}}([ -])(?:[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}|[0-9]{{6}}\1[0-9]{{4,5}})){STOP}",
    "phone": "|".join(PHONES),
    "social": rf"{EDGE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{STOP}",
}
ANY = "|".join(PATTERNS.values())


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def digest_number(key: str, *parts: Column) -> Column:
    """A number below 2**60 that only the key's holder can tell."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, sides: tuple[Column, Column], kind: Column, key: str) -> Column:
    """Permute the pair (left, right) within ``0..sides[0]-1`` by ``0..sides[1]-1``.

    Each round shifts one half by a keyed function of the other.
    """

    def step(pair: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        first = F.when(odd, (pair.l + digest_number(key, kind, turn, pair.r) % sides[0]) % sides[0]).otherwise(pair.l)
        second = F.when(odd, pair.r).otherwise((pair.r + digest_number(key, kind, turn, pair.l) % sides[1]) % sides[1])
        return F.struct(first.alias("l"), second.alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    sides = [F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, size - half)]
    moved = feistel(F.left(digits, half), F.right(digits, size - half), tuple(sides), size, key)
    text = lambda pair: F.concat(F.lpad(pair.l.cast("string"), half, "0"), F.lpad(pair.r.cast("string"), size - half, "0"))
    return let(moved, text)


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits from the right, every first one doubled, as if a check digit followed."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda digit, place: F.when(place % 2 == 1, digit.cast("int")).otherwise(digit.cast("int") * 2))
    return F.aggregate(each, F.lit(0), lambda total, n: total + F.when(n > 9, n - 9).otherwise(n))


def check_digit(body: Column) -> Column:
    return ((10 - luhn_sum(body) % 10) % 10).cast("string")


def iban_check(value: Column) -> Column:
    """The check digits that an IBAN must have, whichever it has."""
    plain = F.regexp_replace(value, "[ -]", "")
    chars = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(2)), F.lit("00")), "")
    add = lambda rest, char: F.when(char.between("0", "9"), rest * 10 + char.cast("int")).otherwise(rest * 100 + F.ascii(char) - 55) % 97
    return F.lpad((98 - F.aggregate(chars, F.lit(0), add)).cast("string"), 2, "0")


def fitted(value: Column, digits: Column) -> Column:
    """``value`` with its digits, in order, taken from ``digits``."""

    def filled(new: Column) -> Column:
        def add(done: Column, char: Column) -> Column:
            number = char.between("0", "9")
            text = F.concat(done.text, F.when(number, F.substr(new, done.used + 1, F.lit(1))).otherwise(char))
            return F.struct(text.alias("text"), (done.used + number.cast("int")).alias("used"))

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
        return F.aggregate(F.split(value, ""), start, add, lambda done: done.text)

    return let(digits, filled)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if it isn't valid."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")

    letters = lambda text, n: F.left(F.translate(F.sha2(F.concat(F.lit(key), text), 256), "0123456789", "ghijklmnop"), F.lit(n))
    mail = F.concat(letters(F.lower(value), 16), F.lit("@"), F.substring_index(value, "@", -1))
    secret = F.left(F.sha2(F.concat(F.lit(key), value), 256), F.length(value))

    part = lambda i: F.element_at(F.split(value, r"\."), i).cast("long")
    address = feistel(part(1) * 256 + part(2), part(3) * 256 + part(4), (F.lit(65536), F.lit(65536)), F.lit("address"), key)
    octets = lambda x: [F.floor(x.l / 256), x.l % 256, F.floor(x.r / 256), x.r % 256]
    address = let(address, lambda x: F.concat_ws(".", *[n.cast("string") for n in octets(x)]))

    dotted = value.contains(".")
    day = F.coalesce(F.try_to_date(value, "yyyy-MM-dd"), F.try_to_date(value, "dd.MM.yyyy"))
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    moved = feistel(F.floor(number / DATE_SIDES[1]), number % DATE_SIDES[1], tuple(map(F.lit, DATE_SIDES)), F.lit("date"), key)
    day = let(moved, lambda x: F.date_add(F.lit(FIRST_DAY).cast("date"), (x.l * DATE_SIDES[1] + x.r).cast("int")))
    date = let(day, lambda x: F.when(dotted, F.date_format(x, "dd.MM.yyyy")).otherwise(F.date_format(x, "yyyy-MM-dd")))

    body = F.left(digits, F.length(digits) - 1)
    card = fitted(value, let(permuted_digits(body, key), lambda new: F.concat(new, check_digit(new))))
    country = F.when(value.startswith("+"), F.regexp_extract(digits, CALLING, 0)).otherwise("")
    phone = fitted(value, F.concat(country, permuted_digits(F.substr(digits, F.length(country) + 1), key)))
    checked = lambda new: F.concat(iban_check(fitted(value, F.concat(F.lit("00"), new))), new)
    iban = fitted(value, let(permuted_digits(F.substr(digits, F.lit(3)), key), checked))
    return (
        F.when(whole("mail"), mail)
        .when(whole("secret"), secret)
        .when(whole("address"), address)
        .when(whole("date"), F.coalesce(date, value))
        .when(whole("iban"), F.when(iban_check(value) == F.left(digits, F.lit(2)), iban).otherwise(value))
        .when(whole("card"), F.when(check_digit(body) == F.right(digits, F.lit(1)), card).otherwise(value))
        .when(whole("phone"), phone)
        .otherwise(fitted(value, permuted_digits(digits, key)))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal values in a text column; adds ``n_replaced``.

    Mail addresses (the name; the domain stays), secret hexadecimal tokens, IP
    addresses, dates from 1900 to 2099, card numbers that pass the Luhn check,
    IBANs with right check digits, telephone and social security numbers.
    Telephone numbers are known by a country code, by a zero before the area
    code or by the North American grouping; their digits must be in groups
    unless a country code leads.  What only looks like one, such as a number
    that fails the check or a 31 February, stays.  Null stays null.
    """
    column = F.col(f"`{text}`")
    values = F.regexp_extract_all(column, F.lit(ANY), F.lit(0))
    found = docs.withColumn("__found", F.when(column.rlike("[0-9@]"), values))
    new = F.transform("__found", lambda value: pseudonym(value, key))
    found = found.withColumn("__new", F.when(F.size("__found") > 0, new))
    between = F.split(column, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, "__new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("__found", "__new", lambda a, b: a != b), lambda x: x))
    replaced = F.when(F.size("__found") > 0, changed).otherwise(0).cast("long")
    return found.withColumns(
        {text: F.when(F.size("__found") > 0, joined).otherwise(column), "n_replaced": replaced}
    ).drop("__found", "__new")


@cache
def drawn_key() -> str:
    """A random key that lasts as long as this process."""
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of this installation, from the session setting ``spark.probeflow.pseudonymKey``.

    Without one, a key is drawn: equal values are then linked within one run of
    the program, but not with those of other runs.
    """
    return spark.conf.get("spark.probeflow.pseudonymKey", None) or drawn_key()


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with personal values replaced."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return with_length(pseudonymise(docs, pseudonym_key(spark)))


def with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed ``text``."""
    return docs.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))
