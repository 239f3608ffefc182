"""Replaces personal data in texts by pseudonyms of the same format.

All work is done by DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w\p{L}\p{M}.%+-])[\w\p{L}\p{M}.%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ACCESS_KEY = r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"
SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
SECRET = r"\b" + SECRET_NAME + r"[A-Za-z0-9/+_-]{8,}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\b\d{3}[.-])\d{3}[ .-]\d{4}\b|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}\b"
SOCIAL = r"\b\d{3}-\d{2}-\d{4}\b"
ADDRESS = r"\b\d{1,3}(?:\.\d{1,3}){3}\b"
DATE = r"\b(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})\b"
DIGITS = r"\d(?:[ -]?\d){12,}+"  # may hold card numbers, next to other numbers
CARDS = [rf"(?=(\b\d(?:[ -]?\d){{{n - 1}}}\b))" for n in range(19, 12, -1)]  # at every place, longest first
BEFORE_CARDS = "|".join([EMAIL, ACCESS_KEY, SECRET, ADDRESS, DATE, SOCIAL])

#: Digits, then small and capital letters: Latin, accented Latin, Greek and Cyrillic.
ALPHABETS = [
    "".join(map(chr, range(ord(first), ord(last) + 1)))
    for first, last in ("09", "az", "AZ", "\u00df\u00f6", "\u00c0\u00d6", "\u00f8\u00ff", "\u00d8\u00de", "\u0100\u017f", "\u03b1\u03c9", "\u0391\u03a1", "\u0430\u044f", "\u0410\u042f")
]

#: Dates from 1800 to 2199, a whole cycle of the calendar, are permuted among themselves.
FIRST_DAY, DAYS = "1800-01-01", (27, 5411)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permute_halves(a: Column, b: Column, low: Column, high: Column, key: str, use: str) -> Column:
    """A keyed permutation of the pairs of numbers below ``high`` and ``low``: a Feistel network."""

    def turn(halves: Column, number: Column) -> Column:
        noise = lambda half: F.conv(F.substring(_digest(key, F.lit(use), low, high, number, half), 1, 15), 16, 10).cast("long")
        first = F.struct(((halves.a + noise(halves.b)) % high).alias("a"), halves.b.alias("b"))
        second = F.struct(halves.a.alias("a"), ((halves.b + noise(halves.a)) % low).alias("b"))
        return F.when(number % 2 == 0, first).otherwise(second)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")), turn)


def permute_number(value: Column, low: Column, high: Column, key: str, use: str) -> Column:
    """A keyed permutation of the numbers below ``low * high``, by quotient and remainder."""
    halves = permute_halves(F.floor(value / low), value % low, low, high, key, use)
    return halves.getField("a") * low + halves.getField("b")


def permute_digits(digits: Column, key: str, use: str) -> Column:
    """A keyed permutation of the strings of up to 36 digits, among those of the same length."""
    power = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    number = lambda text: F.coalesce(text.try_cast("long"), F.lit(0))
    new = permute_halves(number(F.left(digits, rest)), number(F.right(digits, half)), power(half), power(rest), key, use)
    shown = lambda part, size: F.lpad(new.getField(part).cast("string"), size, F.lit("0"))
    return F.concat(shown("a", rest), shown("b", half))


def permute_text(text: Column, key: str, use: str) -> Column:
    """A keyed permutation of strings that keeps digits, the letters of each of ``ALPHABETS``, and all else, in their places."""

    def shifted(half: Column, other: Column, number: Column) -> Column:
        noise = _digest(key, F.lit(use), number, other)

        def one(letter: Column, at: Column) -> Column:
            step = F.conv(F.substring(noise, at % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            out = letter
            for alphabet in ALPHABETS:
                place = F.instr(F.lit(alphabet), letter)
                out = F.when((place > 0) & (letter != ""), F.substring(F.lit(alphabet), (place - 1 + step) % len(alphabet) + 1, F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), one), "")

    def turn(halves: Column, number: Column) -> Column:
        first = F.struct(shifted(halves.a, halves.b, number).alias("a"), halves.b.alias("b"))
        second = F.struct(halves.a.alias("a"), shifted(halves.b, halves.a, number).alias("b"))
        return F.when(number % 2 == 0, first).otherwise(second)

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda halves: F.concat(halves.a, halves.b))


def permute_date(found: Column, key: str) -> Column:
    """Another date in the same notation; a string that is no date from 1800 to 2199 stays."""
    out = found
    for shape, form in ((r"\.", "dd.MM.yyyy"), ("/", "MM/dd/yyyy"), ("/", "dd/MM/yyyy"), ("^....-", "yyyy-MM-dd")):
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        new = permute_number(day, F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date")
        shown = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int")), form)
        out = F.when(found.rlike(shape) & day.between(0, DAYS[0] * DAYS[1] - 1), shown).otherwise(out)
    return out


def permute_address(found: Column, key: str) -> Column:
    """Another IPv4 address; numbers above 255 are no address and stay."""
    parts = F.transform(F.split(found, r"\."), lambda part: part.cast("long"))
    new = permute_number(F.aggregate(parts, F.lit(0).cast("long"), lambda sum, part: sum * 256 + part), F.lit(65536), F.lit(65536), key, "address")
    shown = F.array_join(F.transform(F.array(*[F.lit(24 - 8 * i) for i in range(4)]), lambda bits: F.floor(new / F.pow(F.lit(2), bits)) % 256), ".")
    return F.when(F.forall(parts, lambda part: part < 256), shown).otherwise(found)


def check_digit(payload: Column) -> Column:
    """The Luhn check digit that completes a card number."""
    doubled = F.transform(F.split(F.reverse(payload), ""), lambda c, at: F.greatest(F.instr(F.lit("0123456789"), c) - 1, F.lit(0)) * F.when(at % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda sum, digit: sum + F.when(digit > 9, digit - 9).otherwise(digit))
    return ((10 - total % 10) % 10).cast("string")


def personal_data(text: Column) -> Column:
    """The pattern of all personal data in ``text``.

    No pattern can tell a card number from other digits beside it, such as its expiry date.  So the pattern
    names the text's own card numbers, which are those of 13 to 19 digits with a right check digit.
    """
    runs = F.regexp_extract_all(text, F.lit(DIGITS), F.lit(0))
    numbers = F.flatten(F.transform(runs, lambda run: F.concat(*[F.regexp_extract_all(run, F.lit(card), F.lit(1)) for card in CARDS])))
    digits = lambda number: F.regexp_replace(number, "[^0-9]", "")
    right = lambda number: F.right(digits(number), F.lit(1)) == check_digit(F.substring(digits(number), F.lit(1), F.length(digits(number)) - 1))
    size = lambda number: F.length(digits(number))
    longest_first = lambda a, b: size(b) - size(a)
    cards = F.array_sort(F.filter(F.array_distinct(numbers), right), longest_first)
    named = F.concat(F.lit(rf"{BEFORE_CARDS}|\b(?={DIGITS})(?:"), F.array_join(cards, "|"), F.lit(rf")\b|{PHONE}"))
    return F.when(F.size(cards) > 0, named).otherwise(F.lit(f"{BEFORE_CARDS}|{PHONE}"))


def refill(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced, in order."""
    number = lambda at: F.length(F.regexp_replace(F.substring(layout, F.lit(1), at + 1), "[^0-9]", ""))
    one = lambda letter, at: F.when(letter.rlike("[0-9]"), F.substring(digits, number(at), F.lit(1))).otherwise(letter)
    return F.array_join(F.transform(F.split(layout, ""), one), "")


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data; what only looks like such data stays."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    after = lambda prefix: F.substring(found, F.length(prefix) + 1, F.length(found))
    user, secret_name = F.substring_index(found, "@", 1), F.regexp_extract(found, "^" + SECRET_NAME, 0)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    is_card = F.length(digits).between(13, 19) & ~found.startswith("+")
    new_payload = permute_digits(payload, key, "card")
    card = F.when(F.right(digits, F.lit(1)) == check_digit(payload), refill(found, F.concat(new_payload, check_digit(new_payload)))).otherwise(found)
    country = F.regexp_extract(found, r"^(?:\+\d{1,3}(?=[ .-])|\+)?", 0)
    own = F.regexp_replace(after(country), "[^0-9]", "")
    return (
        F.when(found.contains("@"), F.concat(permute_text(user, key, "user"), after(user)))
        .when(found.rlike(f"^{ACCESS_KEY}$"), F.concat(F.left(found, F.lit(4)), permute_text(F.substring(found, 5, 16), key, "access key")))
        .when(secret_name != "", F.concat(secret_name, permute_text(after(secret_name), key, "secret")))
        .when(found.rlike(f"^{ADDRESS}$"), permute_address(found, key))
        .when(found.rlike(f"^{DATE}$"), permute_date(found, key))
        .when(is_card, card)
        .otherwise(F.concat(country, refill(after(country), permute_digits(own, key, "number"))))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in every text by keyed pseudonyms of the same format.

    ``docs`` needs ``text``; all columns are kept, with their names.  Replaced are the part before the @ of
    e-mail addresses, phone and social security numbers, card numbers with a right check digit, IPv4
    addresses, dates, access keys and named passwords or tokens.  Each format is permuted within itself
    under ``key``, so equal values get equal pseudonyms in all documents, different values different ones,
    and card numbers keep a right check digit.  Other numbers may stand right beside card and phone numbers.  Null and empty texts, and texts without such data, stay.

    Adds ``n_replaced``, the number of strings found and changed, in place of any column of that name.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]).alias("row"))
    rows = rows.withColumn("pattern", personal_data(F.col("row.text")))
    rows = rows.withColumn("found", F.regexp_extract_all("row.text", F.col("pattern"), F.lit(0)))
    rows = rows.withColumn("new", F.transform("found", lambda found: pseudonym(found, key)))
    between = F.split("row.text", F.col("pattern"), -1)
    text = F.array_join(F.zip_with(between, "new", lambda text, new: F.concat(text, F.coalesce(new, F.lit("")))), "")
    changed = F.aggregate(F.zip_with("found", "new", lambda a, b: (a != b).cast("int")), F.lit(0), lambda sum, one: sum + one)
    rows = rows.select(
        F.when(F.size("found") > 0, F.col("row").withField("text", text)).otherwise(F.col("row")).alias("row"), F.coalesce(changed, F.lit(0)).alias("n_replaced")
    )
    return rows.select("row.*", "n_replaced")
