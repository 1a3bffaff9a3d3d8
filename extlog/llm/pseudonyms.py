"""Format-preserving pseudonyms for private data in texts.

Values are found by pattern and validated: card numbers by their check digit,
addresses by their ranges, dates by the calendar.  Each is replaced by another
value of the same format from a keyed Feistel permutation, so equal values get
equal pseudonyms in every document, different values different ones, and nothing
is revealed without the key.

* card numbers: the digits before the check digit are permuted, the check digit is
  made to fit; separators stay in place;
* telephone numbers and national identity numbers: all digits permuted;
* IP addresses: permuted among all addresses;
* dates: permuted among the days of the years 1900 to 2099, written the same way: in
  numbers with a four-digit year, or with an English, German, French or Spanish month name
  (03/12 is read as 3 December, and 12/25 as 25 December);
* e-mail addresses: the name becomes digits of a keyed hash at an example domain;
* secrets such as access tokens: strings of 32 or more letters and digits that change
  between the two like random ones are replaced by a keyed hash of the same length.

Long digit runs that fail the check digit and days that no calendar has are left
as they are.  Everything is built from column expressions.  Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import free_name, read

ROUNDS = 8

#: Month names, twelve of each kind.
MONTHS = (
    "January February March April May June July August September October November December "
    "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec "
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember "
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre "
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()


def date_pattern() -> str:
    """Dates with a year from 1900 to 2099."""
    year, part = "(?:19|20)[0-9]{2}", "(?:0?[1-9]|[12][0-9]|3[01])"
    names = lambda of: "(?iu:" + "|".join(sorted({*of, "Sept"}, key=len, reverse=True)) + ")"
    numbers = [f"{year}{s}{part}{s}{part}|{part}{s}{part}{s}{year}" for s in ("-", "/", r"\.")]
    return (rf"(?<![0-9./-])(?:{'|'.join(numbers)})(?![0-9/-]|\.[0-9])"
            rf"|(?<![0-9A-Za-z./-]){part}(?:st|nd|rd|th|er|\.)? (?:of |de )?{names(MONTHS)}\.?,? (?:de )?{year}(?![0-9-])"
            rf"|(?<![0-9A-Za-z])(?=[A-Za-z]{{3,9}}\.? [0-9]){names(MONTHS[:24])}\.? {part}(?:st|nd|rd|th)?,? {year}(?![0-9-])")


#: Kinds of private data and their patterns, tried in this order at each place of a text.
PATTERNS = (
    # Names, labels and their number are bounded as in real addresses, so that no text makes the search long or deep.
    ("email", r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){0,125}\.[A-Za-z]{2,63}"),
    ("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{32,}+"),
    ("ip", r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?!\.?[0-9])"),
    ("date", date_pattern()),
    ("phone", r"(?<![0-9A-Za-z])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
              r"|(?<![0-9A-Za-z])\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])"
              r"|(?<![0-9A-Za-z.-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9])"),
    ("number", r"(?<![0-9A-Za-z.-])(?:(?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])|(?<![0-9A-Za-z])[0-9]{13,19}(?![0-9A-Za-z])"
               r"|(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
)
ANY = "|".join(p for _, p in PATTERNS)
#: Random strings change between letters and digits far more often than names and titles that hold a year or a number.
LEAST_CHANGES = 4


def keyed_hash(key: str, *parts: Column) -> Column:
    """A non-negative 60-bit number from the key and the parts."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def bound(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, tweak: Column) -> Column:
    """Permute the pairs of numbers below two sizes: each round shifts one half by a keyed hash of the other."""
    def round_(pair: Column, i: Column) -> Column:
        a, b = pair["left"], pair["right"]
        return F.when(i % 2 == 0, F.struct(F.pmod(a + F.pmod(keyed_hash(key, i, tweak, b), left_size), left_size).alias("left"), b.alias("right"))
                      ).otherwise(F.struct(a.alias("left"), F.pmod(b + F.pmod(keyed_hash(key, i, tweak, a), right_size), right_size).alias("right")))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_)


def permuted_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 36 digits permuted among those of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    halves = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), size(half), size(n - half), key, n)
    return bound(halves, lambda h: F.concat(F.lpad(h["left"].cast("string"), half, "0"), F.lpad(h["right"].cast("string"), n - half, "0")))


def check_sum(digits: Column) -> Column:
    """The check sum of a card number: every second digit from the right counts double, less 9 if over 9."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def permuted_number(digits: Column, key: str) -> Column:
    """A digit string permuted; a valid check digit is made to fit the new digits."""
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    fitted = bound(F.concat(body, F.lit("0")), lambda b: F.concat(
        F.substring(b, F.lit(1), F.length(b) - 1), F.pmod(10 - check_sum(b), F.lit(10)).cast("string")))
    card = F.length(digits).between(13, 19) & (check_sum(digits) == 0)
    return F.when(card, fitted).otherwise(permuted_digits(digits, key))


def refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``."""
    def put(state: Column, i: Column) -> Column:
        char, rest = F.substring(value, i, F.lit(1)), state["digits"]
        return F.when(char.rlike("^[0-9]$"), F.struct(F.concat(state["out"], F.substring(rest, 1, 1)).alias("out"), F.substring(rest, 2, 99).alias("digits"))
                      ).otherwise(F.struct(F.concat(state["out"], char).alias("out"), rest.alias("digits")))

    return F.aggregate(F.sequence(F.lit(1), F.length(value)), F.struct(F.lit("").alias("out"), digits.alias("digits")), put)["out"]


def permuted_ip(value: Column, key: str) -> Column:
    """An IP address permuted among all addresses."""
    b = [F.split_part(value, F.lit("."), F.lit(i)).cast("long") for i in range(1, 5)]
    half = F.lit(1 << 16)
    return bound(feistel(b[0] * 256 + b[1], b[2] * 256 + b[3], half, half, key, F.lit("ip")), lambda h: F.concat_ws(
        ".", *[x.cast("string") for side in ("left", "right") for x in (F.floor(h[side] / 256), h[side] % 256)]))


#: Days from the first one to 2099-12-31, and the sides of the smallest near-square grid that holds them.
FIRST_DAY, DAYS, ROWS, COLUMNS = "1900-01-01", 73_049, 271, 270


def date_parts(value: Column) -> Column:
    """A date's day, its three parts as written, what stands around them, and where day and month are; the day is null if no calendar has it."""
    part = r"[0-9]+|\p{L}{3,}"
    split = F.struct(F.regexp_extract_all(value, F.lit(part), F.lit(0)).alias("parts"), F.split(value, part, -1).alias("between"))

    def read_(s: Column) -> Column:
        p = s["parts"]
        year_first, name_first = F.length(p[0]).eqNullSafe(4) & p[0].rlike("^[0-9]"), p[0].rlike("^[^0-9]")
        swapped = ~year_first & ~name_first & p[1].rlike("^(?:1[3-9]|[23][0-9])$")
        month_at = F.when(name_first | swapped, 0).otherwise(1)
        day_at = F.when(year_first, 2).when(name_first | swapped, 1).otherwise(0)
        return F.struct(p.alias("parts"), s["between"].alias("between"), day_at.alias("day_at"), month_at.alias("month_at"),
                        F.when(year_first, 0).otherwise(2).alias("year_at"), swapped.alias("swapped"))

    def dated(s: Column) -> Column:
        word = F.get(s["parts"], s["month_at"])
        # A point after the day is German; names that languages share are looked up there first.
        first = F.when(s["between"][1].startswith(". "), 24).otherwise(0)
        lower = [m.lower() for m in MONTHS]
        name = F.regexp_replace(F.lower(word), "^sept$", "sep")
        here = F.array_position(F.slice(F.array(*map(F.lit, lower)), first + 1, F.lit(len(MONTHS))), name).cast("int")
        at = F.when(here > 0, here + first).otherwise(F.array_position(F.array(*map(F.lit, lower)), name).cast("int"))
        return bound(at, lambda a: s.withField("name_at", a).withField("day", F.try_to_date(F.concat_ws(
            "-", F.get(s["parts"], s["year_at"]), F.lpad(F.when(a > 0, (a - 1) % 12 + 1).otherwise(word.try_cast("int")).cast("string"), 2, "0"),
            F.lpad(F.get(s["parts"], s["day_at"]), 2, "0")), "yyyy-MM-dd")))

    return bound(bound(split, read_), dated)


def permuted_date(value: Column, key: str) -> Column:
    """A day permuted among all days: the grid is permuted again until it gives a day in range.

    Dates that can only be read month first stay among those, so that different dates
    get different pseudonyms.
    """
    first = F.lit(FIRST_DAY).cast("date")

    def step(day: Column) -> Column:
        halves = feistel(F.floor(day / COLUMNS), day % COLUMNS, F.lit(ROWS), F.lit(COLUMNS), key, F.lit("date"))
        return bound(halves, lambda h: h["left"] * COLUMNS + h["right"])

    def moved(s: Column) -> Column:
        out = lambda d: (d >= DAYS) | (s["swapped"] & (F.dayofmonth(F.date_add(first, d.cast("int"))) <= 12))
        tries = F.sequence(F.lit(1), F.when(s["swapped"], 60).otherwise(12))
        return F.date_add(first, F.aggregate(tries, step(F.datediff(s["day"], first).cast("long")), lambda d, _: F.when(out(d), step(d)).otherwise(d)).cast("int"))

    def written(s: Column, day: Column) -> Column:
        parts, named = s["parts"], s["name_at"] > 0
        short = F.exists(parts, lambda p: p.rlike("^[0-9]$")) | (named & ~F.exists(parts, lambda p: p.startswith("0")))
        number = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))
        word = F.get(parts, s["month_at"])
        name = F.get(F.array(*map(F.lit, MONTHS)), F.floor((s["name_at"] - 1) / 12).cast("int") * 12 + F.month(day) - 1)
        month = F.when(~named, number(F.month(day))).when(word == F.upper(word), F.upper(name)).otherwise(name)
        n = F.dayofmonth(day)
        ending = F.when(n.isin(1, 21, 31), "st").when(n.isin(2, 22), "nd").when(n.isin(3, 23), "rd").otherwise("th")
        part = lambda i: F.when(s["day_at"] == i, number(n)).when(s["month_at"] == i, month).otherwise(F.year(day).cast("string"))
        after = lambda i: F.when(s["day_at"] == i, F.regexp_replace(F.regexp_replace(s["between"][i + 1], F.lit("^(?:st|nd|rd|th)"), ending), "^er", "")
                                 ).otherwise(s["between"][i + 1])
        return F.concat(*[c for i in range(3) for c in (part(i), after(i))])

    return F.coalesce(bound(date_parts(value), lambda s: bound(moved(s), lambda day: written(s, day))), value)


def hashed_secret(value: Column, key: str) -> Column:
    """Hexadecimal digits of keyed hashes, as many as the value has characters."""
    blocks = F.sequence(F.lit(0), F.floor(F.length(value) / 64).cast("int"))
    long = F.array_join(F.transform(blocks, lambda i: F.sha2(F.concat_ws("\x1f", F.lit(key), i.cast("string"), value), 256)), "")
    return F.substring(long, F.lit(1), F.length(value))


def is_valid(value: Column) -> Column:
    """Whether a found value passes the checks its pattern can't make: the calendar, the check digit, and a secret's randomness."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    patterns = dict(PATTERNS)
    return (
        F.when(value.rlike(rf"\A(?:{patterns['date']})\z"), date_parts(value)["day"].isNotNull())
        .when(value.rlike(r"\A[0-9 -]+\z") & (F.length(digits) >= 13), check_sum(digits) == 0)
        .when(value.rlike(rf"\A(?:{patterns['secret']})\z"), F.regexp_count(value, F.lit("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]")) >= LEAST_CHANGES)
        .otherwise(True)
    )


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one valid value, by its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_kind = {kind: value.rlike(rf"\A(?:{pattern})\z") for kind, pattern in PATTERNS}
    email = F.concat(F.lit("user"), F.lpad((keyed_hash(key, F.lower(value)) % 10**12).cast("string"), 12, "0"), F.lit("@example.org"))
    return (
        F.when(is_kind["email"], email)
        .when(is_kind["secret"], hashed_secret(value, key))
        .when(is_kind["ip"], permuted_ip(value, key))
        .when(is_kind["date"], permuted_date(value, key))
        .when(is_kind["phone"] | is_kind["number"], refilled(value, permuted_number(digits, key)))
        .otherwise(value)
    )


def pseudonymized(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with private values in ``text`` replaced by pseudonyms, and the number of values replaced.

    The text is cut at the values found; pieces and pseudonyms are then joined in
    turn.  A column named like ``count`` is overwritten.
    """
    found = free_name(docs, "found")
    values = docs.withColumn(found, F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)))
    between = F.split(F.col(text), ANY, -1)
    joined = F.array_join(F.zip_with(
        between, F.transform(F.col(found), lambda v: F.when(is_valid(v), pseudonym(v, key)).otherwise(v)), lambda t, p: F.concat(t, F.coalesce(p, F.lit("")))), "")
    return values.withColumns({
        text: F.when(F.size(found) > 0, joined).otherwise(F.col(text)),
        count: F.coalesce(F.size(F.filter(found, is_valid)), F.lit(0)),
    }).drop(found)


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: str = "demonstration key") -> DataFrame:
    """Every document's text with its private data replaced, and how many values were."""
    return pseudonymized(read(spark, tables_dir, "documents").select("doc_id", "text"), key)
