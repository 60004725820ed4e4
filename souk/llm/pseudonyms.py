"""Format-preserving pseudonyms for personal data in free text.

Values that pass their own validity check (card numbers by the Luhn rule,
account numbers by modulo 97, real calendar dates, possible IP addresses and
social security numbers, phone numbers, mail addresses, assigned credentials)
are replaced by other valid-looking values of the same format.  The
replacement is a keyed Feistel permutation: without the key it cannot be
undone, two different values never meet, and equal values get equal
pseudonyms in every document, so records stay linked.

A Feistel round adds to one half of a value a number derived from the key and
the other half.  Here "adding" respects the format: digits stay digits,
letters stay letters of the same case, day numbers stay within their century.

Everything is a Spark expression evaluated inside the row: no shuffle, no
Python worker, and nothing to look up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 4

# One alternative per kind of value; possessive parts keep matching linear.
_EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
_CREDENTIAL = (
    r"(?<![\p{L}\p{N}])(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)"
    r"\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_+/-]{12,}+"
)
_ADDRESS = r"(?<![\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{N}]|\.[0-9])"
_DATE = r"(?<![\p{N}./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./-])[0-9]{2}\1[0-9]{4})(?![\p{N}]|[./-][0-9])"
_SOCIAL = r"(?<![\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{N}]|-[0-9])"
_PHONE = (
    r"(?<![\p{L}\p{N}])(?:\+[0-9]{1,3}(?:[ .()-]{0,2}[0-9]){7,12}|\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4})(?![\p{N}])"
)
_BEFORE_NUMBERS = "|".join([_EMAIL, _CREDENTIAL, _ADDRESS, _DATE, _SOCIAL])
# Card and account numbers show their end only by their check digits, as other numbers
# and words may follow.  These look ahead from every start, so one run never hides the next.
_ACCOUNT_RUN = (
    r"(?<![\p{L}\p{N}])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![\p{L}\p{N}]))"
)
_CARD_RUN = r"(?<![\p{L}\p{N}])(?=([0-9](?:[ -]?[0-9]){12,18})(?![\p{L}\p{N}]))"
# A run without other numbers beside it may be grouped in any way.
_LONE_CARD = r"(?<![\p{L}\p{N}])(?<![0-9][ -])([0-9](?:[ -]?[0-9]){12,18})(?![\p{L}\p{N}]|[ -][0-9])"
# Beside others, only the last group may be short; else columns of small numbers would pass by chance.
_CARD_GROUPS = "^(?:[0-9]{3,}[ -])*[0-9]+$"
# Every kind holds a digit or an @ or is an assignment; other texts are left at once.
_HINT = r"[0-9@=:]"


def _draw(key: str, label: str, half: Column) -> Column:
    """128 hex digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat(F.lit(f"{key}\x1f{label}\x1f"), half), 512)


def _number(stream: Column, at: int = 1) -> Column:
    """A non-negative number below 2**48 out of a hex stream."""
    return F.conv(F.substring(stream, at, 12), 16, 10).cast("long")


def _shift_characters(value: Column, stream: Column) -> Column:
    """Add the stream to a string, each character within its own class."""

    def shifted(c: Column, i: Column) -> Column:
        by = F.conv(stream.substr((i % F.lit(63)) * F.lit(2) + F.lit(1), F.lit(3)), 16, 10).cast("int")
        code = F.ascii(c)

        def within(first: str, size: int) -> Column:
            return F.char(F.lit(ord(first)) + (code - F.lit(ord(first)) + by) % F.lit(size))

        return (
            F.when(c.between("0", "9"), within("0", 10))
            .when(c.between("a", "z"), within("a", 26))
            .when(c.between("A", "Z"), within("A", 26))
            .otherwise(c)
        )

    return F.when(value == "", value).otherwise(F.array_join(F.transform(F.split(value, ""), shifted), ""))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def permute_characters(value: Column, key: str, label: str = "text") -> Column:
    """Feistel permutation of a string that keeps every character's class."""
    state = _let(
        (F.length(value) / F.lit(2)).cast("int"),
        lambda cut: F.struct(
            value.substr(F.lit(1), cut).alias("left"), value.substr(cut + F.lit(1), F.length(value)).alias("right")
        ),
    )

    def changing(i: int):
        here, there = ("right", "left") if i % 2 else ("left", "right")
        return lambda s: F.struct(
            _shift_characters(s[here], _draw(key, f"{label}{i}", s[there])).alias(here), s[there].alias(there)
        )

    for i in range(_ROUNDS):
        state = _let(state, changing(i))
    return _let(state, lambda s: F.concat(s["left"], s["right"]))


def _permute_parts(parts: list[Column], sizes: list[Column], key: str, label: str) -> Column:
    """Feistel permutation of a tuple of numbers, part i staying in 0 .. sizes[i] - 1."""
    names = [f"p{i}" for i in range(len(parts))]
    state = F.struct(*[p.cast("long").alias(n) for p, n in zip(parts, names)])

    def changing(i: int):
        at = i % len(parts)

        def step(s: Column) -> Column:
            others = F.concat_ws(",", *[s[n].cast("string") for n in names if n != names[at]])
            moved = (s[names[at]] + _number(_draw(key, f"{label}{i}", others))) % sizes[at]
            return F.struct(*[(moved if n == names[at] else s[n]).alias(n) for n in names])

        return step

    for i in range(2 * len(parts)):
        state = _let(state, changing(i))
    return state


def _digits_into(shape: Column, digits: Column) -> Column:
    """Write the letters and digits of ``digits`` over those of ``shape``, keeping its separators."""
    return _let(
        digits,
        lambda new: F.aggregate(
            F.split(shape, ""),
            F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
            lambda s, c: F.when(
                c.rlike("[A-Za-z0-9]"),
                F.struct(
                    F.concat(s["out"], new.substr(s["at"], F.lit(1))).alias("out"), (s["at"] + F.lit(1)).alias("at")
                ),
            ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))),
            lambda s: s["out"],
        ),
    )


def _luhn_sum(digits: Column, first_doubled: int) -> Column:
    """Luhn sum from the right; ``first_doubled`` 0 doubles the last digit, 1 the one before."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda c, i: _let(
                c.cast("int") * F.when(i % F.lit(2) == F.lit(first_doubled), 2).otherwise(1),
                lambda d: F.when(d > 9, d - F.lit(9)).otherwise(d),
            ),
        ),
        F.lit(0),
        lambda a, d: a + d,
    )


def is_card_number(digits: Column) -> Column:
    """True for a digit string whose Luhn sum is a multiple of ten."""
    return _luhn_sum(digits, 1) % F.lit(10) == 0


def _card(value: Column, key: str) -> Column:
    def renumbered(digits: Column) -> Column:
        body = permute_characters(digits.substr(F.lit(1), F.length(digits) - F.lit(1)), key, "card")
        whole = _let(
            body,
            lambda b: F.concat(b, ((F.lit(10) - _luhn_sum(b, 0) % F.lit(10)) % F.lit(10)).cast("string")),
        )
        return F.when(is_card_number(digits), _digits_into(value, whole)).otherwise(value)

    return _let(F.regexp_replace(value, "[^0-9]", ""), renumbered)


def _remainder_97(account: Column) -> Column:
    """Account number modulo 97, letters counting as 10 .. 35, after moving its first four characters to the end."""
    return F.aggregate(
        F.split(F.concat(account.substr(F.lit(5), F.length(account)), account.substr(F.lit(1), F.lit(4))), ""),
        F.lit(0),
        lambda r, c: F.when(c.between("0", "9"), (r * F.lit(10) + F.ascii(c) - F.lit(48)) % F.lit(97)).otherwise(
            (r * F.lit(100) + F.ascii(c) - F.lit(55)) % F.lit(97)
        ),
    )


def _account(value: Column, key: str) -> Column:
    def renumbered(plain: Column) -> Column:
        country = plain.substr(F.lit(1), F.lit(2))
        body = permute_characters(plain.substr(F.lit(5), F.length(plain)), key, "account")
        whole = _let(
            body,
            lambda b: F.concat(
                country,
                F.lpad((F.lit(98) - _remainder_97(F.concat(country, F.lit("00"), b))).cast("string"), 2, "0"),
                b,
            ),
        )
        return F.when(_remainder_97(plain) == 1, _digits_into(value, whole)).otherwise(value)

    return _let(F.replace(value, F.lit(" "), F.lit("")), renumbered)


def _address(value: Column, key: str) -> Column:
    def renumbered(octets: Column) -> Column:
        parts = _permute_parts(
            [octets[0] * F.lit(256) + octets[1], octets[2] * F.lit(256) + octets[3]], [F.lit(65536)] * 2, key, "ip"
        )
        written = _let(
            parts,
            lambda p: F.concat_ws(
                ".",
                *[f(p[n]).cast("string") for n in ("p0", "p1") for f in (lambda x: F.floor(x / 256), lambda x: x % 256)],
            ),
        )
        return F.when(F.forall(octets, lambda o: o <= 255), written).otherwise(value)

    return _let(F.transform(F.split(value, r"\."), lambda o: o.cast("int")), renumbered)


def _date(value: Column, key: str) -> Column:
    iso = value.rlike("^[0-9]{4}-")
    mark = value.substr(F.lit(3), F.lit(1))

    def moved(day: Column) -> Column:
        century = F.floor(F.year(day) / F.lit(100)).cast("int")
        first = F.make_date(century * F.lit(100), F.lit(1), F.lit(1))
        # A century has 92 * 397 days, or 75 * 487 if it begins with a leap year.
        leap = century % F.lit(4) == 0
        rows, width = F.when(leap, 75).otherwise(92), F.when(leap, 487).otherwise(397)
        at = F.datediff(day, first)
        parts = _permute_parts([F.floor(at / width), at % width], [rows, width], key, "date")
        new = _let(parts, lambda p: F.date_add(first, (p["p0"] * width + p["p1"]).cast("int")))
        return F.when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(
            F.concat_ws("", F.date_format(new, "dd"), mark, F.date_format(new, "MM"), mark, F.date_format(new, "yyyy"))
        )

    year_first = F.when(iso, value).otherwise(
        F.concat_ws("-", value.substr(F.lit(7), F.lit(4)), value.substr(F.lit(4), F.lit(2)), value.substr(F.lit(1), F.lit(2)))
    )
    month_first = F.concat_ws(
        "-", value.substr(F.lit(7), F.lit(4)), value.substr(F.lit(1), F.lit(2)), value.substr(F.lit(4), F.lit(2))
    )
    day = F.coalesce(
        F.try_to_timestamp(year_first, F.lit("yyyy-MM-dd")).cast("date"),
        F.when(~iso, F.try_to_timestamp(month_first, F.lit("yyyy-MM-dd")).cast("date")),
    )
    return _let(day, lambda d: F.when(d.isNull() | (F.year(d) < 100), value).otherwise(moved(d)))


def _social(value: Column, key: str) -> Column:
    def renumbered(n: Column) -> Column:
        # Areas 1 .. 899 without 666, groups 1 .. 99, serials 1 .. 9999.
        area = n[0] - F.lit(1) - F.when(n[0] > 666, 1).otherwise(0)
        parts = _permute_parts([area, n[1] - 1, n[2] - 1], [F.lit(898), F.lit(99), F.lit(9999)], key, "social")
        written = _let(
            parts,
            lambda p: F.format_string(
                "%03d-%02d-%04d",
                p["p0"] + F.lit(1) + F.when(p["p0"] >= 665, 1).otherwise(0),
                p["p1"] + F.lit(1),
                p["p2"] + F.lit(1),
            ),
        )
        valid = (n[0] > 0) & (n[0] < 900) & (n[0] != 666) & (n[1] > 0) & (n[2] > 0)
        return F.when(valid, written).otherwise(value)

    return _let(F.transform(F.split(value, "-"), lambda x: x.cast("int")), renumbered)


def _phone(value: Column, key: str) -> Column:
    """Keeps the country code; the rest of the digits are permuted."""
    code = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .()-])", 0)
    rest = value.substr(F.length(code) + F.lit(1), F.length(value))
    return F.concat(code, _digits_into(rest, permute_characters(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")))


def _email(value: Column, key: str) -> Column:
    """Permutes the part before the @ and keeps the domain."""
    return F.concat(
        permute_characters(F.substring_index(value, "@", 1), key, "mail"),
        F.lit("@"),
        F.substring_index(value, "@", -1),
    )


def _credential(value: Column, key: str) -> Column:
    secret = F.regexp_extract(value, r"[A-Za-z0-9_+/-]+$", 0)
    return F.concat(
        value.substr(F.lit(1), F.length(value) - F.length(secret)), permute_characters(secret, key, "credential")
    )


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one matched value, or the value itself if it fails its check."""
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike("[=:]"), _credential(value, key))
        .when(value.rlike("^[A-Z]{2}"), _account(value, key))
        .when(value.rlike(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$"), _address(value, key))
        .when(value.rlike(r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4})$"), _date(value, key))
        .when(value.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), _social(value, key))
        .when(value.rlike(r"^\+|^\(|^[0-9]{3}[ .-][0-9]{3}[.-][0-9]{4}$"), _phone(value, key))
        .otherwise(_card(value, key))
    )


def _longest_valid(runs: Column, least: int, valid) -> Column:
    """The longest valid beginning of each run that ends at a separator or with the run."""

    def longest(run: Column) -> Column:
        beginnings = F.transform(
            F.filter(
                F.sequence(F.length(run), F.lit(least), F.lit(-1)),
                lambda n: run.substr(n + F.lit(1), F.lit(1)).isin("", " ", "-") & ~run.substr(n, F.lit(1)).isin(" ", "-"),
            ),
            lambda n: run.substr(F.lit(1), n),
        )
        return F.get(F.filter(beginnings, valid), F.lit(0))

    return F.filter(F.transform(runs, longest), lambda value: value.isNotNull())


def _pattern(text: Column) -> Column:
    """Pattern of all values in ``text``, its valid card and account numbers written out."""

    def is_card(value: Column) -> Column:
        digits = F.regexp_replace(value, "[^0-9]", "")
        return (F.length(digits) >= 13) & is_card_number(digits)

    def runs(pattern: str) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(1))

    numbers = F.concat(
        _longest_valid(runs(_CARD_RUN), 13, lambda v: v.rlike(_CARD_GROUPS) & is_card(v)),
        F.filter(runs(_LONE_CARD), is_card),
        _longest_valid(runs(_ACCOUNT_RUN), 12, lambda v: _remainder_97(F.replace(v, F.lit(" "), F.lit(""))) == 1),
    )
    # In falling order a number stands before its own beginnings.
    return _let(
        F.sort_array(F.array_distinct(numbers), asc=False),
        lambda found: F.when(F.size(found) == 0, F.lit(f"{_BEFORE_NUMBERS}|{_PHONE}")).otherwise(
            F.concat(
                F.lit(_BEFORE_NUMBERS + r"|(?<![\p{L}\p{N}])(?:"),
                F.array_join(found, "|"),
                F.lit(r")(?![\p{L}\p{N}])|" + _PHONE),
            )
        ),
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the personal data in column ``text`` of ``docs``; every other column is kept.

    With ``count``, a column of that name tells how many values changed.  A
    NULL text stays NULL (count 0), an empty one empty; texts without such
    values are returned unchanged to the byte.
    """
    values = F.regexp_extract_all(F.col(text), F.col("_pattern"), F.lit(0))
    between = F.split(F.col(text), F.col("_pattern"), -1)
    hinted = docs.withColumn("_pattern", F.when(F.col(text).rlike(_HINT), _pattern(F.col(text))))
    hinted = hinted.withColumn("_values", values)
    renamed = hinted.withColumn("_renamed", F.transform("_values", lambda v: pseudonym(v, key)))
    found = F.size(F.coalesce("_values", F.array().cast("array<string>"))) > 0
    rewritten = F.when(
        found,
        F.array_join(
            F.zip_with(between, F.col("_renamed"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
        ),
    ).otherwise(F.col(text))
    changed = F.when(
        found, F.size(F.filter(F.arrays_zip("_values", "_renamed"), lambda p: p["_values"] != p["_renamed"]))
    ).otherwise(0)
    extra = {count: changed} if count else {}
    return renamed.withColumns({text: rewritten, **extra}).drop("_pattern", "_values", "_renamed")
