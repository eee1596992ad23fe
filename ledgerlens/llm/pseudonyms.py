"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same form.

Values are permuted by a Feistel network whose key the caller holds, so a value
gets the same pseudonym in every document and different values of one form stay
different. Everything runs in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\d.]*\d)"
_DAY, _MONTH, _YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:1[89]|20)\d\d"
DATE = (
    rf"(?<!\d)(?:{_YEAR}(?:-{_MONTH}-{_DAY}|/{_MONTH}/{_DAY}|\.{_MONTH}\.{_DAY})"
    + "".join(rf"|{a}{sep}{b}{sep}{_YEAR}" for sep in ("-", "/", r"\.") for a, b in ((_DAY, _MONTH), (_MONTH, _DAY))) + r")(?!\d)")
#: By country code, the number of digits after it and what they start with; the first that fits counts.
NATIONAL = {
    "1": {10: ""}, "7": {10: ""}, "33": {9: ""}, "34": {9: ""}, "44": {10: ""}, "52": {10: ""}, "54": {11: r"\D{0,2}9", 10: ""},
    "55": {11: r"\D{0,2}\d\d\D{0,2}9", 10: ""}, "56": {9: ""}, "57": {10: ""}, "61": {9: ""}, "81": {10: r"\D{0,2}[789]0", 9: ""},
    "86": {11: ""}, "91": {10: ""}, "351": {9: ""},
}
_ABROAD = "|".join(
    rf"{code}(?:[ .-]?\(0\))?(?={start})(?:[ .()-]{{0,2}}\d){{{n}}}(?!\d)" for code, forms in NATIONAL.items() for n, start in forms.items())
# Of other countries a further group of digits counts unless an address or a date starts there.
_OTHER = rf"\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:[ .-]?(?!(?:{_OCTET}\.){{3}}|{_YEAR}-)\d{{2,4}}){{2,3}}(?!\d)"
_AT_HOME = "|".join((
    r"(?:1[ .-])?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}", r"(?:1[ .-])?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}",
    r"\(\d\d\)[ .-]?9?\d{4}[ .-]?\d{4}", r"\d\d 9\d{4}[ -]\d{4}",
    r"0[1-9](?:[ .-]\d\d){4}", r"0\d{2,3}[ -]\d{3,4}[ -]\d{4}", r"0\d{4}[ -]\d{6}",
))
PHONE = rf"(?:\+(?:{_ABROAD}|{_OTHER})|(?<![\d.+-])(?:{_AT_HOME})(?![.-]?\d))"
ACCOUNT = r"(?<![\d+])\d(?:[ -]?\d){12,17}(?!\d)"
PERSONAL = "|".join((EMAIL, PHONE, ADDRESS, DATE, ACCOUNT))


def _digest(key: str, *parts: Column) -> Column:
    """A non-negative 60-bit number that depends on the key and all parts."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of pairs below ``(left_size, right_size)``, as a struct ``left, right``."""
    def step(pair: Column, turn: Column) -> Column:
        a, b = pair["left"], pair["right"]
        moved = F.pmod(a + F.pmod(_digest(key, F.lit(kind), left_size, turn, b), left_size), left_size)
        other = F.pmod(b + F.pmod(_digest(key, F.lit(kind), right_size, turn, a), right_size), right_size)
        odd = turn % 2 == 1
        return F.struct(F.when(odd, moved).otherwise(a).alias("left"), F.when(odd, b).otherwise(other).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of digit strings of one length, up to 36 digits."""
    cut = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - cut
    pair = permuted(F.substring(digits, F.lit(1), cut), F.substring(digits, cut + 1, rest), _power(cut), _power(rest), key, kind)
    return F.concat(F.lpad(pair["left"].cast("string"), cut, "0"), F.lpad(pair["right"].cast("string"), rest, "0"))


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right doubled; valid numbers give a multiple of ten."""
    def worth(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.transform(F.split(F.reverse(digits), "(?!^)(?=.)"), worth), F.lit(0), lambda a, b: a + b)


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced one by one."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, char: Column) -> Column:
        is_digit = (char >= "0") & (char <= "9")
        new = F.when(is_digit, F.substring(digits, done["next"], F.lit(1))).otherwise(char)
        return F.struct(F.concat(done["text"], new).alias("text"), (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(form, "(?!^)(?=.)"), start, put)["text"]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PERSONAL`` matches.

    Account numbers with a valid check digit get one that is valid. Phone numbers
    keep their country code. Dates that exist stay within their hundred years,
    others are left alone; 03/04/1999 is read as the third of April.
    """
    digits = F.regexp_replace(value, r"\D", "")
    moved = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "checked")
    check = F.pmod(-luhn_sum(F.concat(moved, F.lit("0"))), F.lit(10)).cast("string")
    account = F.when(luhn_sum(digits) % 10 == 0, F.concat(moved, check)).otherwise(permuted_digits(digits, key, "account"))

    # A number has the same pseudonym with and without its country code or leading zero.
    country = F.regexp_extract(value, rf"^\+(?:{'|'.join(NATIONAL)})(?:[ .-]?\(0\))?|^\+\d{{1,3}}(?=\D)|^\+\d|^1(?=[ .-])|^0", 0)
    local = F.substring(value, F.length(country) + 1, F.length(value))
    phone = F.concat(country, _refilled(local, permuted_digits(F.regexp_replace(local, r"\D", ""), key, "phone")))

    octets = F.transform(F.split(value, r"\."), lambda o: F.try_to_number(o, F.lit("999")).cast("long"))
    host = permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), key, "address")
    address = F.concat_ws(".", *[
        F.floor(host[side] / 256) if high else host[side] % 256 for side in ("left", "right") for high in (True, False)])

    # 36,525 days are 75 times 487.
    plain = F.translate(value, "/.", "--")
    year_first, day_first = value.rlike(r"^\d{4}"), F.split(plain, "-")[1].try_cast("int") <= 12
    read = F.when(year_first, F.try_to_date(plain, "yyyy-M-d")).when(day_first, F.try_to_date(plain, "d-M-yyyy")).otherwise(
        F.try_to_date(plain, "M-d-yyyy"))
    day = F.datediff(read, F.lit("1800-01-01").cast("date"))
    within = F.pmod(day, F.lit(36525))
    date = permuted(F.floor(within / 487), within % 487, F.lit(75), F.lit(487), key, "date")
    moved_day = F.date_add(F.lit("1800-01-01").cast("date"), (day - within + date["left"] * 487 + date["right"]).cast("int"))

    written = F.when(year_first, F.date_format(moved_day, "yyyy-MM-dd")).when(day_first, F.date_format(moved_day, "dd-MM-yyyy")).otherwise(
        F.date_format(moved_day, "MM-dd-yyyy"))
    new_date = F.replace(written, F.lit("-"), F.regexp_extract(value, r"\D", 0))

    letters = F.translate(F.sha2(F.concat(F.lit(key), F.lower(value)), 256), "0123456789", "ghijklmnop")
    email = F.concat(F.substring(letters, 1, 12), F.lit("@"), F.substring(letters, 13, 8), F.lit(".invalid"))
    return (
        F.when(value.contains("@"), email).when(value.rlike(f"^{ADDRESS}$"), address)
        .when(value.rlike(f"^{DATE}$"), F.coalesce(new_date, value)).when(value.rlike(f"^{PHONE}$"), phone)
        .otherwise(_refilled(value, account))
    )


def replace_personal(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_replaced`` (0 for a null text, which stays null)."""
    whole = F.col(text)
    found = F.when(whole.rlike(PERSONAL), F.regexp_extract_all(whole, F.lit(PERSONAL), F.lit(0)))
    between = F.when(found.isNotNull(), F.split(whole, PERSONAL))
    split = docs.withColumns({"__found": found, "__between": between})
    pieces = F.zip_with("__between", F.transform("__found", lambda v: pseudonym(v, key)),
                        lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return split.withColumns({
        text: F.when(F.col("__found").isNull(), whole).otherwise(F.array_join(pieces, "")),
        "n_replaced": F.coalesce(F.size("__found"), F.lit(0)).cast("int"),
    }).withColumn("n_replaced", F.greatest("n_replaced", F.lit(0))).drop("__found", "__between")
