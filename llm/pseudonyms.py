"""Format-preserving pseudonyms for personal data in texts.

E-mail addresses, phone, card and social security numbers, IPv4 addresses,
dates and labelled access tokens are found, validated and replaced by other
values of the same format.  A keyed Feistel network permutes each format's
values, so equal values get equal pseudonyms in every document, different
values different ones, and nobody without the key can tell which belong
together with the originals.  The key itself is data: a plan, and so a log
of it, names only the column that holds it.

Everything is built from SQL expressions.  Values are permuted in two ways:
characters of an alphabet (digits, hexadecimal digits, letters and digits),
by adding a hash of one half to the other half character by character; and
numbers below a * b (dates, addresses), by adding hashes modulo a and b.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.tables import corpus_table

ROUNDS = 8
DIGITS = "0123456789"
HEX = "0123456789abcdef"
LETTERS_DIGITS = "abcdefghijklmnopqrstuvwxyz0123456789"

#: Dates of these years are permuted among each other: seven 28-year leap cycles,
#: 71,589 = 147 * 487 days.  Others are no one's birthday or appointment.
FIRST_DAY, DAY_FACTORS = "1904-01-01", (147, 487)

_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IPV4 = rf"{_BYTE}(?:\.{_BYTE}){{3}}(?!\.?\d)"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
#: Country codes as they are assigned: of one, two or three digits, none the beginning of another.
COUNTRY = (
    r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|"
    r"(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d)"
)
#: Numbers with a country code and 8 to 12 more digits, grouped in any way.
WORLD_PHONE = rf"{COUNTRY}(?:[ .()/-]{{0,2}}\d){{8,12}}(?!\d)"
SSN = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!\d)"
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)"
ISO_DATE = r"\d{4}-\d\d-\d\d(?!\d)"
SLASH_DATE = r"\d\d/\d\d/\d{4}(?!\d)"
DOT_DATE = r"\d\d\.\d\d\.\d{4}(?!\d)"
TOKEN = r"""(?<=(?i:token|secret|password|key) ?[=:] ?["'])[A-Za-z0-9]{16,}(?=["'])"""
#: A value starts where no letter, digit or sign that could belong to it comes before.
ANY = rf"(?<![A-Za-z0-9._%+-])(?:{'|'.join([EMAIL, IPV4, ISO_DATE, DOT_DATE, SLASH_DATE, SSN, PHONE, WORLD_PHONE, CARD, TOKEN])})"


def _literal(text: str) -> str:
    """SQL literal of a text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _hash_number(*parts: str) -> str:
    """SQL: a non-negative 48-bit number from a hash of ``parts``."""
    return f"cast(conv(substring(sha2(concat({', '.join(parts)}), 256), 1, 12), 16, 10) as bigint)"


def _permute_characters(text: str, alphabet: str, key: str) -> str:
    """SQL: ``text``, made of characters of ``alphabet``, permuted among all such texts of its length.

    Each character takes its own three hexadecimal digits of a 512-bit hash, and every 42 characters take a new hash.
    ``key`` is a list of SQL texts, separated by commas.
    """
    size = len(alphabet)
    hashed = f"sha2(concat({key}, ':', k, if(i > 42, concat(':', (i - 1) div 42), ''), ':', s.b), 512)"
    shift = f"cast(conv(substring({hashed}, 3 * ((i - 1) % 42) + 1, 3), 16, 10) as int)"
    moved = f"substring('{alphabet}', 1 + (instr('{alphabet}', c) - 1 + {shift}) % {size}, 1)"
    added = f"if(s.a = '', '', array_join(zip_with(split(s.a, ''), sequence(1, length(s.a)), (c, i) -> {moved}), ''))"
    return (
        f"aggregate(sequence(1, {ROUNDS}), "
        f"named_struct('a', substring({text}, 1, cast(length({text}) / 2 as int)), "
        f"'b', substring({text}, cast(length({text}) / 2 as int) + 1)), "
        f"(s, k) -> named_struct('a', s.b, 'b', {added}), s -> concat(s.a, s.b))"
    )


def _permute_number(number: str, a: int, b: int, key: str) -> str:
    """SQL: ``number``, below a * b, permuted among all such numbers."""
    x = f"(s.x + {_hash_number(key, "':x:', k, ':', s.y")}) % {a}"
    y = f"(s.y + {_hash_number(key, "':y:', k, ':', s.x")}) % {b}"
    step = f"if(k % 2 = 0, named_struct('x', {x}, 'y', s.y), named_struct('x', s.x, 'y', {y}))"
    return (
        f"aggregate(sequence(1, {ROUNDS}), named_struct('x', cast({number} as bigint) div {b}, "
        f"'y', cast({number} as bigint) % {b}), (s, k) -> {step}, s -> s.x * {b} + s.y)"
    )


def _in_format(value: str, characters: str, kind: str) -> str:
    """SQL: ``value`` with its characters of class ``kind`` replaced, in turn, by ``characters``."""
    return (
        f"aggregate(split({value}, ''), named_struct('o', '', 'r', {characters}), (s, c) -> "
        f"if(c rlike '{kind}', named_struct('o', concat(s.o, substring(s.r, 1, 1)), 'r', substring(s.r, 2)), "
        f"named_struct('o', concat(s.o, c), 'r', s.r)), s -> s.o)"
    )


def _luhn_sum(digits: str, doubled: int) -> str:
    """SQL: Luhn sum; every second digit from the right counts double, from the last on if ``doubled`` is 1."""
    return (
        f"aggregate(zip_with(split(reverse({digits}), ''), sequence(1, length({digits})), (c, i) -> "
        f"if(i % 2 = {doubled}, cast(c as int) * 2 - if(c >= '5', 9, 0), cast(c as int))), 0, (s, d) -> s + d)"
    )


def _date(value: str, pattern: str, key: str) -> str:
    day = f"datediff(to_date(try_to_timestamp({value}, '{pattern}')), date'{FIRST_DAY}')"
    a, b = DAY_FACTORS
    moved = f"date_format(date_add(date'{FIRST_DAY}', cast({_permute_number(day, a, b, key)} as int)), '{pattern}')"
    return f"if(coalesce({day} between 0 and {a * b - 1}, false), {moved}, {value})"


def _security_number(value: str, key: str) -> str:
    """SQL: a social security number permuted among all valid ones: areas 001 to 899 but 666, no part all zeros."""
    area, group, serial = (f"cast(substring({value}, {at}, {n}) as bigint)" for at, n in ((1, 3), (5, 2), (8, 4)))
    number = f"(({area} - if({area} > 666, 2, 1)) * 99 + {group} - 1) * 9999 + {serial} - 1"
    new_area = "n div 989901 + if(n div 989901 >= 665, 2, 1)"
    parts = f"lpad({new_area}, 3, '0'), lpad(n div 9999 % 99 + 1, 2, '0'), lpad(n % 9999 + 1, 4, '0')"
    return f"transform(array({_permute_number(number, 898 * 99, 9999, key)}), n -> concat_ws('-', {parts}))[0]"


def _pseudonym(key: str) -> str:
    """SQL: the pseudonym of a found value ``v``, or ``v`` itself if it isn't valid."""

    def part(use: str) -> str:
        return f"{key}, ':{use}'"

    def like(pattern: str) -> str:
        return f"v rlike {_literal(f'^(?:{pattern})$')}"

    local, digits = "substring_index(v, '@', 1)", "regexp_replace(v, '[^0-9]', '')"
    plain = f"regexp_replace(lower({local}), '[^a-z0-9]', '')"
    mailbox = _in_format(f"lower({local})", _permute_characters(plain, LETTERS_DIGITS, part("mail")), "[a-z0-9]")
    email = f"concat(if({local} = upper({local}), upper({mailbox}), {mailbox}), '@', substring_index(v, '@', -1))"
    octets = "transform(split(v, '[.]'), o -> cast(o as bigint))"
    address = f"aggregate({octets}, 0L, (s, o) -> s * 256 + o)"
    moved = f"transform(array({_permute_number(address, 65536, 65536, part("ip"))}), n -> concat_ws('.', shiftright(n, 24), shiftright(n, 16) & 255, shiftright(n, 8) & 255, n & 255))[0]"
    payload = f"transform(array({_permute_characters(f'left({digits}, length({digits}) - 1)', DIGITS, part("card"))}), p -> concat(p, (10 - {_luhn_sum('p', 1)} % 10) % 10))[0]"

    def phone(country: str) -> str:
        code = f"regexp_extract(v, {_literal('^' + country)}, 0)"
        rest = f"substring(v, length({code}) + 1)"
        number = _permute_characters(f"regexp_replace({rest}, '[^0-9]', '')", DIGITS, part("phone"))
        return f"concat({code}, {_in_format(rest, number, '[0-9]')})"

    token_hex = _permute_characters("lower(v)", HEX, part("token"))
    token_any = _permute_characters("lower(v)", LETTERS_DIGITS, part("token"))
    return f"""CASE
        WHEN contains(v, '@') THEN {email}
        WHEN {like(IPV4)} THEN {moved}
        WHEN {like(ISO_DATE)} THEN {_date('v', 'yyyy-MM-dd', key)}
        WHEN {like(DOT_DATE)} THEN {_date('v', 'dd.MM.yyyy', key)}
        WHEN {like(SLASH_DATE)} THEN {_date('v', 'MM/dd/yyyy', key)}
        WHEN {like(SSN)} THEN {_security_number('v', part("ssn"))}
        WHEN {like(PHONE)} THEN {phone('[+][0-9]+')}
        WHEN {like(WORLD_PHONE)} THEN {phone(COUNTRY)}
        WHEN {like(CARD)} THEN if({_luhn_sum(digits, 0)} % 10 = 0, {_in_format('v', payload, '[0-9]')}, v)
        WHEN lower(v) rlike '^[0-9a-f]+$' THEN if(v = upper(v), upper({token_hex}), {token_hex})
        ELSE if(v = upper(v), upper({token_any}), {token_any}) END"""


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in the column ``text``; all other columns and rows stay.

    Repeated rows get equal texts, and an empty table stays empty.
    Numbers that fail their check (a card's Luhn digit, a calendar date, an
    address byte over 255) stay as they are, as does a null or empty text.
    Keep ``key``, any text but the empty one, as secret as the texts.
    """
    if not key:
        raise ValueError("the key must not be empty")
    held = f"key_{secrets.token_hex(8)}"  # no other column has this name
    keys = docs.sparkSession.createDataFrame([(key,)], f"{held} string")
    found = _literal(ANY)
    replaced = f"transform(regexp_extract_all({text}, {found}, 0), v -> {_pseudonym(held)})"
    joined = f"array_join(zip_with(split({text}, {found}, -1), {replaced}, (t, p) -> concat(t, coalesce(p, ''))), '')"
    keyed = docs.withColumn(held, keys.scalar())
    return keyed.withColumn(text, F.expr(f"if({text} rlike {found}, {joined}, {text})")).drop(held)


def pipeline_key() -> str:
    """The key in $PSEUDONYM_KEY; without one, a new key, so that only one run's pseudonyms are linked."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, pipeline_key())
