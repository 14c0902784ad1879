"""Personal data replaced by surrogates.

Found are e-mail and IP addresses, telephone, payment card, bank account (IBAN)
and US social security numbers, assigned secrets, and names after a title with
every other mention of them in the same text.  A surrogate keeps the shape of what
it replaces: each digit stays a digit and each letter a letter of its script,
case and sound (vowel or consonant), and punctuation stays.  All values of one
shape are permuted by a keyed Feistel cipher that walks on until its checks
pass: card and account numbers have right check digits again, an address possible numbers,
and a given name from the lists becomes another one of its gender and script.
Each word of a name has one surrogate, wherever in a name it stands.

Since this is a permutation, equal values get equal surrogates in every
document and different values never collide, without a table of all values.  Whoever has the
key can undo it, so the key is as secret as the data: see :func:`secret_key`.
"""

from __future__ import annotations

import hashlib
import ipaddress
import math
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import free_name

KEY_SETTING = "spark.vigil.surrogates.secret"
ALPHABETS = ["0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "àáâãäåèéêëìíîïòóôõöùúûüý", "çćčďłñńřśšťźżž", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
HEX = "0123456789abcdef"
GIVEN_NAMES = {
    "female latin": """alice amanda amelia amy andrea angela anita anna anne barbara beatrice brigitte camille carla carmen caroline catherine
    charlotte chloe christine clara claudia deborah diana dorothy elena elizabeth emily emma eva fiona franziska gabriela grace hannah
    heather helen helena ingrid irene isabel jane jennifer jessica joan johanna julia karen katharina katherine laura linda lisa lucia
    lucy margaret maria marie martha mary megan melissa monica nancy nicole nina olivia patricia paula petra priya rachel rebecca rosa
    ruth sabine sandra sarah silvia sofia sophie stephanie susan teresa ursula valentina victoria""".split(),
    "male latin": """aaron adam alan albert alejandro alexander andrew anthony antonio arthur benjamin bernd brian carlos charles christian
    christopher claude daniel david dennis diego edward eric felix fernando francisco frank george gerald hans harold heinrich henry
    hugo jack jacob james jason javier jeffrey john jonas jonathan jorge jose joseph juan julien karl kenneth kevin klaus lucas luis
    marco mark markus martin matthew michael miguel nicholas oliver oscar pablo patrick paul pedro peter philip pierre rafael raymond
    richard robert ronald samuel sebastian simon stefan stephen steven thomas timothy tobias victor walter william wolfgang""".split(),
    "female cyrillic": """александра алина анастасия анна вера виктория галина дарья екатерина елена ирина ксения лариса любовь людмила марина мария
    надежда наталья нина оксана ольга полина светлана софия тамара татьяна юлия""".split(),
    "male cyrillic": """александр алексей анатолий андрей антон артём борис вадим василий виктор виталий владимир дмитрий евгений иван игорь кирилл
    константин максим михаил николай олег павел пётр роман сергей степан юрий""".split(),
}
LISTED = {name: names for names in GIVEN_NAMES.values() for name in names}
TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora|Г-н|Г-жа"

NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
SSN = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"
ENTITIES = regex.compile(rf"""
    (?<email>(?<![\w.+-])[\w.+-]{{1,64}}@[\p{{Latin}}0-9-]{{1,63}}(?:\.[\p{{Latin}}0-9-]{{1,63}}){{0,7}}\.[A-Za-z]{{2,24}})
  | (?:(?i:\b(?:api[_-]?key|token|secret|password|passwd|pwd)\b)["']?\s{{0,3}}[:=]\s{{0,3}}["']?(?<secret>[A-Za-z0-9_+/=-]{{8,512}}))
  | (?<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
  | (?<ipv6>(?<![\w:])[0-9A-Fa-f]{{1,4}}(?::{{1,2}}[0-9A-Fa-f]{{1,4}}){{2,7}}(?![\w:]))
  | (?<iban>(?<!\w)[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?(?!\w))
  | (?<ssn>(?<![\w-]){SSN}(?![\w-]))
  | (?:(?i:\b(?:tel|telephone|phone|fax|telefon|téléphone|teléfono|тел)\b)[.:]{{0,2}}\s{{0,3}}(?<phone>\(?\d{{2,5}}\)?(?:[ ./-]?\d{{2,8}}){{1,4}})(?!\w))
  | (?<phone>(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,4}}(?!\d)|(?<![\w(])\(\d{{3}}\)\s?\d{{3}}-\d{{4}}(?!\d))
  | (?<card>(?<![\w.-])\d(?:[ -]?\d){{12,}}+)
  | (?:\b(?:{TITLES})\b\.?[ ](?<name>{NAME}(?:[ ]{NAME})?))
""", regex.VERBOSE)
CARD_GROUPS = regex.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}")
NAME_PART = regex.compile(r"\p{L}{2,}")
NAME_WORD = regex.compile(r"(?<!\w)\p{Lu}\p{L}{1,30}(?!\w)")
#: What every entity holds, to pass over texts without any at once.
CUE = regex.compile(rf"@|\d[ .()-]*\d|[:=]|\b(?:{TITLES})\b")


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the numbers below ``size``: four Feistel rounds over two nearly equal halves."""
    low = math.isqrt(size - 1) + 1 if size > 1 else 1
    high = -(-size // low)
    while True:
        left, right = divmod(value, low)
        for turn in range(4):
            seed = b"%d:%d" % (turn, right if turn % 2 == 0 else left)
            spread = int.from_bytes(hashlib.shake_256(key + seed).digest(size.bit_length() // 8 + 9), "big")
            if turn % 2 == 0:
                left = (left + spread) % high
            else:
                right = (right + spread) % low
        value = left * low + right
        if value < size:
            return value


def _same_shape(text: str, key: bytes, passes: Callable[[str], bool], alphabets: list[str]) -> str:
    """Another text of the same shape that passes; ``text`` passes too."""
    lower = text.lower() if len(text.lower()) == len(text) else text
    places = [(i, a) for i, c in enumerate(lower) for a in alphabets if c in a]
    size = math.prod(len(a) for _, a in places)
    shape = "".join(next((a[0] for a in alphabets if c in a), c) for c in lower).encode("utf-8", "surrogatepass")
    number = 0
    for i, a in places:
        number = number * len(a) + a.index(lower[i])
    while True:
        number, out = permute(number, size, key + shape), list(lower)
        rest = number
        for i, a in reversed(places):
            rest, digit = divmod(rest, len(a))
            out[i] = a[digit]
        if passes("".join(out)):
            return "".join(c.upper() if t.isupper() else c for c, t in zip(out, text))


def valid_card(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2]) and (
        sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def find_cards(run: str) -> list[tuple[int, int]]:
    """Start and end of the card numbers in a run of digit groups, which other numbers may stand next to.

    The whole run may be one card in any grouping.  A part of it has groups of
    three digits or more and begins with the digit of a payment network, or any
    list of small numbers or years would hold some.  Cards in a usual grouping
    go first, then longer ones."""
    groups = [m.span() for m in regex.finditer(r"\d+", run)]
    digits = sum(b - a for a, b in groups)
    found = [(0, len(run), digits)] if digits <= 19 and valid_card(run) else []
    for i, (start, _) in enumerate(groups):
        size = 0
        for a, end in groups[i:] if run[start] in "23456" else ():
            size += end - a
            if end - a < 3 or size > 19:
                break
            if size >= 13 and valid_card(run[start:end]):
                found.append((start, end, size))
    out: list[tuple[int, int]] = []
    taken = bytearray(len(run))
    for start, end, _ in sorted(found, key=lambda card: (not CARD_GROUPS.fullmatch(run, card[0], card[1]), -card[2])):
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            out.append((start, end))
    return sorted(out)


def valid_ip(text: str) -> bool:
    return all(int(part) < 256 and (part == "0" or part[0] != "0") for part in text.split("."))


def valid_ipv6(text: str) -> bool:
    try:
        return ipaddress.ip_address(text).version == 6
    except ValueError:
        return False


def valid_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


_CIRCLES: dict[bytes, dict[str, str]] = {}


def _next_name(key: bytes) -> dict[str, str]:
    """Each listed name's successor in a keyed circle of its list, so that none stays."""
    if key not in _CIRCLES:
        circles = [sorted(names, key=lambda n: hashlib.sha256(key + n.encode()).digest()) for names in GIVEN_NAMES.values()]
        _CIRCLES[key] = {a: b for names in circles for a, b in zip(names, names[1:] + names[:1])}
    return _CIRCLES[key]


def _name_word(word: str, key: bytes) -> str:
    if word.lower() in LISTED:
        new = _next_name(key)[word.lower()]
        return new.upper() if word.isupper() else new.title()
    return _same_shape(word, key, lambda t: t not in LISTED, ALPHABETS)


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The surrogate of an entity."""
    key = hashlib.sha256(key + kind.encode()).digest()
    if kind == "card":
        return text[0] + _same_shape(text[1:], key + text[0].encode(), lambda t: valid_card(text[0] + t), ALPHABETS)
    if kind == "ip":
        strict = valid_ip(text)  # numbers with leading zeros are permuted among themselves
        return _same_shape(text, key, lambda t: valid_ip(t) == strict and all(int(p) < 256 for p in t.split(".")), ALPHABETS)
    if kind == "iban":  # the country stays
        return text[:2] + _same_shape(text[2:], key + text[:2].encode(), lambda t: valid_iban(text[:2] + t), ALPHABETS)
    if kind == "ssn":
        return _same_shape(text, key, lambda t: regex.fullmatch(SSN, t) is not None, ALPHABETS)
    if kind == "phone" and text[0] == "+":
        country = regex.match(r"\+\d{1,3}(?=\D)|\+\d", text)[0]
        return country + _same_shape(text[len(country):], key + country.encode(), lambda t: True, ALPHABETS)
    if kind == "email":
        address, dot, top = text.rpartition(".")
        return _same_shape(address, key + top.lower().encode(), lambda t: True, ALPHABETS) + dot + top
    if kind == "ipv6" or kind == "secret" and regex.fullmatch("[0-9a-f]+", text):
        return _same_shape(text, key, lambda t: True, [HEX])
    if kind == "name":
        return NAME_PART.sub(lambda m: _name_word(m[0], key), text)
    return _same_shape(text, key, lambda t: True, ALPHABETS)


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each entity, in order."""
    found, at = [], 0
    while m := ENTITIES.search(text, at):
        kind = m.lastgroup
        start, end = m.span(kind)
        at = m.end()
        if kind == "card":
            cards = [(kind, start + a, start + b) for a, b in find_cards(m[kind])]
            found += cards
            # the last group may begin an address
            last = start + m[kind].rfind(" ") + 1
            at = max(last if last > start else end, cards[-1][2] if cards else 0)
        elif kind == "iban" and not valid_iban(m[kind]):
            at = start + 4  # what follows may be a card number
        elif kind != "ipv6" or valid_ipv6(m[kind]):
            found.append((kind, start, end))
    return _with_mentions(text, found)


def _with_mentions(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The entities, and between them each word that stands in one of their names."""
    names = {word for kind, start, end in found if kind == "name" for word in NAME_PART.findall(text[start:end].lower())}
    if not names:
        return found
    out, at = [], 0
    for entity in [*found, ("", len(text), len(text))]:
        out += [("name", *m.span()) for m in NAME_WORD.finditer(text, at, entity[1]) if m[0].lower() in names]
        out.append(entity)
        at = entity[2]
    return out[:-1]


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with surrogates, and kind, start and end of each in the new text."""
    if not CUE.search(text):
        return text, []
    out, found, at, size = [], [], 0, 0
    for kind, start, end in find_entities(text):
        new = surrogate(kind, text[start:end], key)
        out += [text[at:start], new]
        size += start - at
        found.append((kind, size, size + len(new)))
        size, at = size + len(new), end
    return "".join(out) + text[at:], found


def secret_key(spark: SparkSession) -> str:
    """The key in the session's setting ``spark.vigil.surrogates.secret``, which Spark hides in its logs.

    Without that setting it is a new random key.  Then nobody can turn the
    surrogates back, and those of two calls have nothing to do with each other."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def replace_personal_data(texts: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replaces personal data in a text column and adds ``entities``, an array
    of kind, start and end (in characters of the new text), empty if there are none.

    The same key gives the same surrogates in every run.  A null text stays
    null with no entities, and a text without entities stays as it is.  A
    column named ``entities`` is replaced.  Nothing is exchanged between tasks."""
    secret = key.encode()

    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [replace_entities(t, secret) if isinstance(t, str) else (None, []) for t in batch]
            yield pd.DataFrame({"text": [t for t, _ in rows],
                                "entities": [[{"kind": k, "start": s, "end": e} for k, s, e in found] for _, found in rows]})

    done = F.pandas_udf(replace, "text string, entities array<struct<kind:string,start:int,end:int>>")(F.col(text))
    new = free_name(texts)
    columns = [F.col(f"{new}.text").alias(c) if c == text else F.col(c) for c in texts.columns if c != "entities"]
    return texts.withColumn(new, done).select(*columns, f"{new}.entities")
