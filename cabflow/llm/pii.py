"""Format-preserving pseudonyms for personal numbers and dates in texts.

Each value found is first validated, then permuted by a keyed Feistel network
within its own format: a card number becomes another valid card number, a
date another date. Equal values get equal pseudonyms in every document, and
no two values share one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1800-01-01"
# Days from FIRST_DAY on that are permuted: the square of this number.
DAY_SIDE = 365

# What is looked for, in this order at each place of a text.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
# A value of another kind behind a space is not part of a card number.
CARD = rf"(?<![\p{{L}}\p{{N}}])\d(?:(?:-|\x20(?!{DATE}|{ADDRESS}|{SOCIAL}))?\d){{12,18}}(?![\p{{L}}\p{{N}}])"
FOUND = "|".join([EMAIL, PHONE, DATE, ADDRESS, SOCIAL, CARD])


def _noise(key: str, kind: str, turn: Column, half: Column) -> Column:
    """A keyed pseudo-random number below 2**60."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs below (``left_size``, ``right_size``), as fields ``l`` and ``r``.

    A Feistel network whose rounds add a keyed function of one half to the other, modulo its size.
    """

    def turn(halves: Column, i: Column) -> Column:
        l, r = halves["l"], halves["r"]
        new_l = F.when(i % 2 == 0, (l + _noise(key, kind, i, r)) % left_size).otherwise(l)
        new_r = F.when(i % 2 == 1, (r + _noise(key, kind, i, l)) % right_size).otherwise(r)
        return F.struct(new_l.cast("long").alias("l"), new_r.cast("long").alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    n = F.length(digits)
    n_left = F.floor(n / 2).cast("int")
    size = lambda k: F.pow(F.lit(10.0), k).cast("long")
    new = permuted(F.substring(digits, F.lit(1), n_left), F.substring(digits, n_left + 1, n - n_left), size(n_left), size(n - n_left), key, kind)
    # One evaluation of the permutation serves both halves.
    both = F.transform(F.array(new), lambda h: F.concat(F.lpad(h["l"].cast("string"), n_left, "0"), F.lpad(h["r"].cast("string"), n - n_left, "0")))
    return F.element_at(both, 1)


def check_digit(payload: Column) -> Column:
    """The last digit that makes a card number valid."""
    back = F.reverse(payload)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def in_format(original: Column, digits: Column) -> Column:
    """``original`` with its digits replaced, in order, by ``digits``."""
    gaps = F.split(original, "[0-9]")
    return F.array_join(F.zip_with(gaps, F.split(digits, "(?<=[0-9])(?=[0-9])"), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def card_pseudonym(value: Column, key: str) -> Column:
    """``value`` with the longest valid card number in it replaced; other numbers may stand beside it.

    A card number starts and ends at a separator. Behind another number, only
    its last group may have fewer than four digits.
    """
    parts = F.split(value, "(?<=[ -])")
    n = F.size(parts)
    text = lambda first, last: F.array_join(F.slice(parts, first, last - first + 1), "")

    def span(first: Column, last: Column) -> Column:
        own = text(first, last)
        return F.struct(F.length(F.regexp_replace(own, "[^0-9]", "")).alias("size"), text(F.lit(1), first - 1).alias("before"), own.alias("own"), text(last + 1, n).alias("after"))

    def valid(s: Column) -> Column:
        digits = F.regexp_replace(s["own"], "[^0-9]", "")
        card_like = (s["before"] == "") | ~s["own"].rlike("(^|[ -])[0-9]{1,3}[ -][0-9]")
        return F.when((s["size"] >= 13) & card_like, check_digit(F.substring(digits, F.lit(1), s["size"] - 1)) == F.right(digits, F.lit(1))).otherwise(False)

    def replaced(s: Column) -> Column:
        digits = F.regexp_replace(s["own"], "[^0-9]", "")
        new = F.transform(F.array(permuted_digits(F.substring(digits, F.lit(1), s["size"] - 1), key, "card")), lambda p: in_format(s["own"], F.concat(p, check_digit(p))))
        return F.concat(s["before"], F.element_at(new, 1), s["after"])

    spans = F.flatten(F.transform(F.sequence(F.lit(1), n), lambda first: F.transform(F.sequence(first, n), lambda last: span(first, last))))
    longest = F.slice(F.reverse(F.array_sort(F.filter(spans, valid))), 1, 1)
    return F.coalesce(F.get(F.transform(longest, replaced), F.lit(0)), value)


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one matched value, or the value itself where it fails its validation."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    # A phone number keeps its country code.
    country = F.substring(digits, F.lit(1), F.length(digits) - 10)
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    half = F.lit(65536)
    address = F.transform(
        F.array(permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], half, half, key, "address")),
        lambda h: F.concat_ws(".", F.floor(h["l"] / 256), h["l"] % 256, F.floor(h["r"] / 256), h["r"] % 256),
    )
    day = F.date_diff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    side = F.lit(DAY_SIDE)
    date = F.transform(
        F.array(permuted(F.floor(day / DAY_SIDE), day % DAY_SIDE, side, side, key, "date")),
        lambda h: F.date_add(F.lit(FIRST_DAY).cast("date"), (h["l"] * DAY_SIDE + h["r"]).cast("int")).cast("string"),
    )
    return (
        F.when(value.contains("@"), F.concat(F.lit("user"), F.substring(F.sha2(F.concat(F.lit(key + ":email:"), F.lower(value)), 256), 1, 12), F.lit("@mail.invalid")))
        .when(value.startswith("+"), in_format(value, F.concat(country, permuted_digits(F.right(digits, F.lit(10)), key, "phone"))))
        .when(value.rlike("^" + DATE + "$"), F.when((day >= 0) & (day < DAY_SIDE**2), date[0]).otherwise(value))
        .when(value.contains("."), F.when(F.forall(parts, lambda p: p <= 255), address[0]).otherwise(value))
        .when(F.length(digits) == 9, in_format(value, permuted_digits(digits, key, "social")))
        .otherwise(card_pseudonym(value, key))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in ``text`` and add ``n_replaced``, their number.

    Covers e-mail addresses, phone numbers with country code, ISO dates, IPv4
    addresses, numbers like 123-45-6789 and card numbers with a right check
    digit. A null text stays null with 0 replaced. An address gets a keyed
    digest, as it has no fixed format. An old ``n_replaced`` column is replaced.
    """
    found = F.regexp_extract_all("text", F.lit(FOUND), F.lit(0))
    busy = F.col("text").rlike(r"[0-9@]")
    return (
        docs.withColumn("_found", F.when(busy, found))
        .withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
        .withColumn(
            "text",
            F.when(
                F.size("_found") > 0,
                F.array_join(F.zip_with(F.split("text", FOUND), "_new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), ""),
            ).otherwise(F.col("text")),
        )
        .withColumn("n_replaced", F.coalesce(F.size(F.filter(F.arrays_zip("_found", "_new"), lambda p: p["_found"] != p["_new"])), F.lit(0)))
        .drop("_found", "_new")
    )
