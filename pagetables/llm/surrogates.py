"""Replacement of personal data and secrets by made-up values of the same kind.

A surrogate is a keyed permutation of the original's own characters' classes: digits become
digits, vowels vowels, and separators, case and length stay. A permutation never gives two values
the same surrogate, and the same value has the same one in every document, so distinctness and
coreference hold over the whole corpus without a table of values. Where a surrogate has to meet
a condition, such as a card's check digit, the permutation is applied again until it does, which
keeps it one to one. Given names change places within their own gender and script.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.given_names import GIVEN_NAMES
from pagetables.llm.tasks import map_batches
from pagetables.llm.token_ids import chunks

TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora".split()
_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
            "áéíóúàèäöüâêîôû", "ÁÉÍÓÚÀÈÄÖÜÂÊÎÔÛ", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
            "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ")


def _script(first: int, last: int, fits: Callable[[str], bool] = str.isalpha) -> str:
    """The letters of a range that are in no class yet."""
    return "".join(c for c in map(chr, range(first, last + 1)) if fits(c) and c not in "".join(_LETTERS))


#: After letters chosen by hand come other Latin and Cyrillic ones, Greek, Armenian, Hebrew, Arabic,
#: Devanagari, Thai, Georgian, Japanese, Chinese and Korean.
CLASSES = ("0123456789", *_LETTERS, *(
    _script(first, last, fits) for first, last in ((0xC0, 0x17F), (0x370, 0x3FF), (0x400, 0x52F), (0x531, 0x587))
    for fits in (str.islower, str.isupper)), *(_script(*ends) for ends in (
        (0x5D0, 0x5EA), (0x620, 0x64A), (0x904, 0x939), (0xE01, 0xE2E), (0x10D0, 0x10FA), (0x3041, 0x3096),
        (0x30A1, 0x30FA), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))))
_CLASS = {c: k for k, chars in enumerate(CLASSES) for c in chars}
_PLAIN = r"[^\W\d_a-zа-яß-ÿ][^\W\d_]+"
_NAME = rf"(?:[A-Z]['’])?{_PLAIN}(?:-{_PLAIN})*"
#: After a given name these make a place or thing of it.
NO_SURNAMES = frozenset("""Airport Avenue Bay Beach Bridge Castle Cathedral Church City College County Court
    Falls Gardens Hall Hospital Hotel House Island Islands Italy Lake Museum Palace Park Peak Place Railway River Road
    School Square Station Street Texas Theatre Tower University Valley Virginia""".split())
#: What can stand between the names of a person.
_LINK = r"(?:(?:[A-ZА-Я]\.|von|van|der|den|de|del|della|di|da|dos|du|la|le|bin|ibn|al|ter|zu) )*"
NEXT_NAME = re.compile(rf" {_LINK}({_NAME})")

_IP = r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
_DAY, _MONTH, _YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:19|20)\d\d"
_DATE = (rf"(?:{_YEAR}[-./]{_MONTH}[-./]{_DAY}|{_DAY}[-./]{_DAY}[-./]{_YEAR}|{_YEAR}[-–/]{_YEAR})"
         r"(?!\d)")
_CARD = rf"\d(?:(?:[ -](?!{_IP}|{_DATE}))?\d){{12,18}}(?!\d)"
#: What may stand between two digits of a phone number; another address or date ends it.
_BREAK = rf"[ .\-/()\xa0\u202f]{{1,3}}(?!{_IP}|{_DATE})"
_GAP, _WIDE_GAP = f"(?:{_BREAK})?", rf"(?:{_BREAK}(?=\d\d))?"
PHONE = "|".join((
    # +1 415 555 0123, (415) 555-0123
    r"(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-]))\d{3}[ .-]?\d{4}(?!\d)",
    # +33 1 23 45 67 89, 01 23 45 67 89
    r"(?:\+33 ?(?:\(0\) ?)?|0)[1-9](?:[ .-]?\d\d){4}(?!\d)",
    # +49 30 12345678, 0049 30 12345678
    rf"(?:\+|00(?!\d{{11}}))[1-9](?:{_GAP}\d){{7,14}}(?!\d)",
    # 0171 1234567, (030) 123 456 78, 01711234567
    rf"(?=\(0\d{{1,4}}\)|0\d{{1,4}}[ /-]|0[1-9]\d{{8}})\(?0(?:{_WIDE_GAP}\d){{8,11}}(?!\d)",
    # (22) 555 12 34, 612 345 678
    rf"(?!{_CARD})(?=\(\d{{2,4}}\)(?:[ .-]\d{{2,5}}){{2}})\(\d(?:{_WIDE_GAP}\d){{8,14}}(?!\d)",
    rf"(?<!\d )[6-9]\d\d[ .-]\d{{3}}[ .-]\d{{3}}(?!{_GAP}\d)"))
#: All kinds start at the start of a word, and none with a plain lower-case word before a space,
#: unless "=" or ":" follows. Passing over other places first makes the search several times faster.
PATTERN = re.compile(r"(?<![A-Za-z0-9])(?!(?!bearer )[a-z]{1,31}[ ,\n][^\s=:])(?:" + "|".join((
    r"(?P<email>(?<!\w)[^\W_][\w.%+-]*@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})",
    r"\b(?i:bearer) (?P<bearer>[A-Za-z0-9._~+/-]{16,}=*)",
    r"\b(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|AIza|[rs]k[_-](?:live|test|proj|ant)[_-]|sk-)(?P<token>[\w-]{16,})",
    r"(?:\b(?i:password|passwd|pwd|token|secret|api[_-]?key)\s*[=:]\s*[\"']?)(?P<secret>[^\s\"']{6,})",
    r"\b(?P<key_id>(?:AKIA|ASIA)[0-9A-Z]{16}|[0-9a-f]{32,128})\b",
    rf"(?<![\d.])(?P<ip>{_IP})",
    r"(?<![\w:.])(?P<ipv6>[0-9A-Fa-f]{0,4}:(?:[0-9A-Fa-f]{0,4}:){1,6}"
    r"(?:(?:\d{1,3}\.){3}\d{1,3}|[0-9A-Fa-f]{1,4}|(?<=::)))(?!\w|:\w)",
    rf"(?<!\d[-./])(?P<date>{_DATE})",
    r"\b(?P<isbn>(?i:ISBN)(?:-1[03])?:? ?\d[\d -]{8,15}[\dX]|97[89](?:-\d{1,7}){3}-\d)\b",
    r"\b(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b",
    rf"(?<![\w+])(?<!\d[-./,])(?P<phone>{PHONE})",
    rf"(?<![\d+])(?P<card>{_CARD})",
    rf"\b(?:(?:{'|'.join(TITLES)})\b\.? )(?P<titled>{_LINK}{_NAME}(?: {_LINK}{_NAME})?)",
    rf"\b(?P<name>{_NAME})(?= {_LINK}{_NAME})")) + ")")


@lru_cache(maxsize=16)
def _by_name(given_names: tuple[str, ...]) -> dict[str, list[str]]:
    """The names of the same line for each name; one in several lines belongs to the first."""
    out: dict[str, list[str]] = {}
    for line in given_names:
        own = [name for name in dict.fromkeys(line.split()) if name not in out]
        out.update(dict.fromkeys(own, own))
    return out


@lru_cache(maxsize=16)
def _exchange(given_names: tuple[str, ...], key: bytes) -> dict[str, str]:
    """The given name that each one is replaced by."""
    out = {}
    for line in {id(line): line for line in _by_name(given_names).values()}.values():
        ring = sorted(line, key=lambda n: _mask(key, "given", n))
        out.update(zip(ring, ring[1:] + ring[:1]))
    return out


def _mask(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), key=key, digest_size=16).digest())


def permute(number: int, sizes: tuple[int, int], key: bytes, use: str) -> int:
    """A keyed permutation of the numbers below sizes[0] * sizes[1], by a Feistel network."""
    left, right = divmod(number, sizes[1])
    for turn in range(4):
        left = (left + _mask(key, use, sizes, turn, 0, right)) % sizes[0]
        right = (right + _mask(key, use, sizes, turn, 1, left)) % sizes[1]
    return left * sizes[1] + right


def disguise(value: str, key: bytes, use: str) -> str:
    """``value`` with other characters of the same classes; one to one for each ``use``."""
    places = [i for i, c in enumerate(value) if c in _CLASS]
    if not places:
        return value
    bases = [len(CLASSES[_CLASS[value[i]]]) for i in places]
    form = "".join(chr(65 + _CLASS[c]) if c in _CLASS else c for c in value)
    half = len(places) // 2
    sizes = tuple(int(np.prod([1, *some], dtype=object)) for some in (bases[:half], bases[half:]))
    number = 0
    for i, base in zip(places, bases):
        number = number * base + CLASSES[_CLASS[value[i]]].index(value[i])
    number = permute(number, sizes, key, use + form)
    out = list(value)
    for i, base in zip(reversed(places), reversed(bases)):
        number, digit = divmod(number, base)
        out[i] = CLASSES[_CLASS[value[i]]][digit]
    return "".join(out)


def _until(step: Callable[[str], str], value: str, fits: Callable[[str], bool]) -> str:
    """Walk along the permutation to the next value that ``fits``, as the first one must.

    Then no two values end at the same one.
    """
    new = step(value)
    while not fits(new):
        new = step(new)
    return new


def luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def _other_name(name: str, key: bytes, given: dict[str, str]) -> str:
    """Another name in the same letter case; SMITH and Smith stay the same person."""
    if name.islower():
        return name
    plain = name if name in given else name.capitalize()
    new = given.get(plain) or _until(lambda v: disguise(v, key, "family"), plain, lambda v: v not in given)
    if name == plain:
        return new
    if name.isupper():
        return new.upper()
    return "".join(c.upper() if old.isupper() else c for c, old in zip(new, name)) + new[len(name):]


@lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes, given_names: tuple[str, ...] = GIVEN_NAMES) -> str:
    """The replacement of ``value``; never the value itself unless it has nothing to change."""
    if kind in ("name", "titled"):
        return re.sub(r"[^\W\d_]+", lambda m: _other_name(m[0], key, _exchange(given_names, key)), value)
    if kind == "ip":
        number = _until(lambda v: str(permute(int(v), (65536, 65536), key, kind)),
                        str(int(ipaddress.IPv4Address(value))),
                        lambda v: ipaddress.IPv4Address(int(v)).is_global
                        == ipaddress.IPv4Address(value).is_global)
        return str(ipaddress.IPv4Address(int(number)))
    if kind == "ipv6":
        network, rest = divmod(int(ipaddress.IPv6Address(value)), 1 << 112)
        rest = permute(rest, (1 << 56, 1 << 56), key, f"{kind} {network}")
        return str(ipaddress.IPv6Address((network << 112) + rest))
    fixed = {"card": 1, "iban": 2, "key_id": 4 * value.startswith(("AKIA", "ASIA"))}.get(kind, 0)
    if kind == "phone" and value.startswith("+"):
        fixed = re.match(r"\+\d{1,3}(?=\D)|\+", value).end()
    if kind == "email":
        name, _, suffix = value.rpartition(".")
        return disguise(name, key, kind) + "." + suffix
    if not fixed and re.fullmatch("[0-9a-f]{8,}", value):
        half = len(value) // 2
        number = permute(int(value, 16), (16 ** (len(value) - half), 16 ** half), key, "hex")
        return f"{number:0{len(value)}x}"
    start, rest = value[:fixed], value[fixed:]
    return start + _until(lambda v: disguise(v, key, kind + start), rest,
                          lambda v: kind != "card" or luhn(start + v) == luhn(value))


def _is_address(value: str) -> bool:
    """Whether ``value`` is an IP address, and not a time or names in code such as ``a::b``."""
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return any(c.isdigit() for c in value) or len(value.replace("::", ":").split(":")) > 2


def _end_of_name(text: str, m: re.Match, given: dict[str, list[str]]) -> int:
    """Where the person ends whose first name is ``m``, or 0 if that is no given name."""
    name, end = m["name"], 0
    while name.split("-")[0] in given and (more := NEXT_NAME.match(text, end or m.end())):
        if more[1] in NO_SURNAMES:
            return end
        name, end = more[1], more.end()
    return end


def replace_entities(text: str, key: bytes,
                     given_names: tuple[str, ...] = GIVEN_NAMES) -> tuple[str, list[dict]]:
    """``text`` with surrogates, and each one's kind, place in the new text and value."""
    given = _by_name(given_names)
    out, done, size, found = [], 0, 0, []
    for m in PATTERN.finditer(text):
        kind, value = m.lastgroup, m[m.lastgroup]
        start, end = m.span(kind)
        if kind == "name":
            end = _end_of_name(text, m, given) if start >= done else 0
            if not end:
                continue
            value = text[start:end]
        if (kind in ("date", "isbn") or kind in ("ip", "ipv6") and not _is_address(value)
                or kind == "card" and not value.isdigit() and not luhn(value)):
            continue
        new = surrogate(kind, value, key, given_names)
        out += [text[done:start], new]
        size += start - done
        found.append({"kind": {"titled": "name", "ipv6": "ip", "bearer": "secret", "token": "secret"}.get(kind, kind), "start": size,
                      "end": size + len(new), "surrogate": new})
        size += len(new)
        done = end
    return "".join([*out, text[done:]]), found


ENTITIES = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("surrogate", T.StringType())]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("surrogate", pa.string())]))


def replace_personal_data(docs: DataFrame, key: bytes | None = None, text_col: str = "text",
                          entities_col: str | None = "entities",
                          given_names: Iterable[str] = GIVEN_NAMES) -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and their list in ``entities_col``.

    Replaced are mail and IP addresses, phone, card and account numbers, passwords, keys and
    tokens, and persons named with a title or one of ``given_names`` before another name. These are
    lines of names, one line for each gender and script; about 1,400 names are built in. ``key`` (up to 64 bytes)
    decides the surrogates; without one, each call takes a new secret key, so that its surrogates
    can't be linked to those of another. Null and other texts stay as they are, with an empty
    list. A column named like ``entities_col`` is replaced; None adds no list.
    """
    key, names = key or secrets.token_bytes(32), tuple(given_names)
    docs = docs.drop(entities_col) if entities_col else docs
    schema = T.StructType([*docs.schema.fields, *([T.StructField(entities_col, ENTITIES)]
                                                  if entities_col else [])])
    at = docs.columns.index(text_col)

    def replace(batches):
        for batch in batches:
            for part in chunks(batch, text_col):
                texts = part[text_col]
                new, lists = texts.to_pylist(), [[]] * len(texts)
                for i, text in enumerate(new):
                    if text:
                        new[i], lists[i] = replace_entities(text, key, names)
                columns = [*part.columns[:at], pa.array(new, texts.type), *part.columns[at + 1:],
                           *([pa.array(lists, _ARROW)] if entities_col else [])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return map_batches(docs, replace, schema)


def shared_surrogates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Surrogates that stand for several values: ``kind``, ``surrogate`` and ``n_values``.

    ``before`` and ``after`` list entities as ``id``, ``place``, ``kind`` and ``value``. There is
    no row if all distinct values stayed distinct.
    """
    return (before.join(after.withColumnRenamed("value", "surrogate"), ["id", "place", "kind"])
            .groupBy("kind", "surrogate").agg(F.countDistinct("value").alias("n_values"))
            .where("n_values > 1"))


def protect_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with surrogates for the personal data and secrets in their texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return replace_personal_data(docs.select("doc_id", "text"), key)
