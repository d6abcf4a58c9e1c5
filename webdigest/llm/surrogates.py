"""Personal data replaced by keyed surrogates of the same type and format.

An entity's characters are taken as the digits of one number, each in the
alphabet of its own kind (digit, vowel, consonant, ...), and a keyed
permutation of all such numbers gives the surrogate.  So the same entity has
the same surrogate in every document, different entities have different ones,
and length, script, case and punctuation stay.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webdigest.llm.texts import quoted, text_udf, with_text_results, without

# First names by script and gender; a surrogate comes from the same list.
FIRST_NAMES = (
    ("Alice", "Anna", "Barbara", "Caroline", "Charlotte", "Elizabeth", "Emily", "Julia", "Katharina", "Laura", "Lucia",
     "Margaret", "Maria", "Patricia", "Rebecca", "Sarah", "Sophie", "Susan", "Ursula", "Victoria",
     "Amanda", "Amy", "Andrea", "Angela", "Ashley", "Betty", "Brenda", "Carmen", "Carol", "Carolyn", "Catherine", "Christine",
     "Claire", "Claudia", "Cynthia", "Deborah", "Debra", "Diana", "Donna", "Dorothy", "Elena", "Emma", "Eva", "Fatima",
     "Hannah", "Heather", "Helen", "Ingrid", "Isabel", "Jacqueline", "Janet", "Jennifer", "Jessica", "Joyce", "Judith", "Julie",
     "Karen", "Katherine", "Kathleen", "Kelly", "Kimberly", "Linda", "Lisa", "Marie", "Martha", "Martina", "Mary", "Melissa",
     "Michelle", "Monika", "Nancy", "Nicole", "Olivia", "Pamela", "Petra", "Rachel", "Sabine", "Samantha", "Sandra", "Sharon",
     "Shirley", "Sofia", "Stephanie", "Teresa", "Yvonne"),
    ("Alexander", "Andreas", "Carlos", "Charles", "David", "Edward", "François", "George", "James", "John", "Jürgen",
     "Klaus", "Michael", "Miguel", "Paul", "Peter", "Richard", "Robert", "Thomas", "William",
     "Aaron", "Adam", "Ahmed", "Albert", "Andrew", "Anthony", "Antonio", "Arthur", "Benjamin", "Brandon", "Brian", "Christian",
     "Christopher", "Daniel", "Dennis", "Donald", "Douglas", "Eric", "Fernando", "Francisco", "Frank", "Gary", "Gerald", "Gregory",
     "Hans", "Harold", "Henry", "Jacob", "Jason", "Javier", "Jean", "Jeffrey", "Jeremy", "Jerry", "Jonathan", "José", "Joseph",
     "Joshua", "Juan", "Justin", "Keith", "Kenneth", "Kevin", "Larry", "Louis", "Luis", "Manuel", "Mark", "Martin", "Matthew",
     "Mohammed", "Nathan", "Nicholas", "Oliver", "Patrick", "Philip", "Pierre", "Ralph", "Raymond", "Roger", "Ronald", "Ryan",
     "Samuel", "Scott", "Sebastian", "Stefan", "Stephen", "Steven", "Timothy", "Tyler", "Walter", "Wolfgang", "Zachary"),
    ("Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"),
    ("Александр", "Андрей", "Владимир", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"),
)
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")

# Characters of one alphabet stand for each other.
ALPHABETS = (
    "0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "àáâãäåæèéêëìíîïòóôõöøùúûüýÿ", "çñß", "аеиоуыэюяё", "бвгджзйклмнпрстфхцчшщъь",
    "αεηιουω", "βγδζθκλμνξπρσςτφχψ", "ąćęłńśźżčďěňřšťůžğşșțăőű", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "אבגדהוזחטיכלמנסעפצקרשת",
    "".join(map(chr, range(0x4E00, 0x9FA6))), "".join(map(chr, range(0xAC00, 0xD7A4))),
)
HEX = "0123456789abcdef"

_PLACE = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}

@lru_cache(maxsize=None)
def _place(letter: str) -> tuple[str, int] | None:
    """A letter's alphabet and place in it; letters of other scripts stand for those near them in Unicode."""
    if letter in _PLACE or not letter.isalpha():
        return _PLACE.get(letter)
    block = ord(letter) // 128 * 128
    near = "".join(c for c in map(chr, range(block, block + 128)) if c.isalpha() and c == c.lower() and c not in _PLACE)
    return (near, near.index(letter)) if letter in near else None


_HEX_PLACE = {c: (HEX, i) for i, c in enumerate(HEX)}

_UPPER = "".join(c for c in map(chr, range(0x590)) if c.isupper())
_CAPITAL = rf"[{_UPPER}][\w'’-]*\w"
_MORE = rf"(?: (?:[{_UPPER}]\.|{_CAPITAL}))"
_FIRST = "|".join(sorted((n for names in FIRST_NAMES for n in names), key=len, reverse=True))
# Words that come just before a full name, and those that come just after one, whatever the name.
_INTRODUCING = ("name is", "name", "Dear", "Hello", "Hi", "Regards", "regards", "Sincerely", "sincerely", "contact", "Contact", "patient", "customer")
_TELLING = ("said", "says", "wrote", "writes", "told", "asked", "replied", "lives", "works", "was born")
# What a text must have for a pattern to match, and the pattern, whose group is the name.
_NAMES = (
    (frozenset(TITLES), re.compile(rf"(?<!\w)(?:{'|'.join(TITLES)})\.? ([^\W\d_][\w'’-]*{_MORE}{{0,3}})")),
    (frozenset(_FIRST.split("|")), re.compile(rf"(?<!\w)((?:{_FIRST}){_MORE}{{1,3}})")),
    (frozenset(w.split()[0] for w in _INTRODUCING), re.compile(rf"(?<!\w)(?:{'|'.join(_INTRODUCING)})[:,]?\s+({_CAPITAL}{_MORE}{{1,3}})")),
    (
        frozenset(w.split()[0] for w in _TELLING),
        re.compile(rf"(?<!\w)(?!(?:The|An?|New|United) )({_CAPITAL}(?: [{_UPPER}]\.)? {_CAPITAL}) (?:{'|'.join(_TELLING)})(?!\w)"),
    ),
)
_FIRST_SET, _WORD = set(_FIRST.split("|")), re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d")


@dataclass(frozen=True)
class Surrogates:
    """Makes surrogates under a secret ``key``."""

    key: bytes

    def _round(self, kind: str, number: int, value: int) -> int:
        text = f"{kind} {number} {value}".encode()
        return int.from_bytes(blake2b(text, key=self.key[:64], digest_size=64).digest(), "big")

    def permuted(self, kind: str, digits: list[int], bases: list[int]) -> list[int]:
        """Another number with these ``bases`` for each number; no number stands for itself.

        Two halves are added to each other under keyed functions, which can be
        undone.  One is added in between, so that nothing stays where it was.
        """
        half = len(digits) // 2
        sizes, parts = [1, 1], [0, 0]
        for i, (digit, base) in enumerate(zip(digits, bases)):
            side = i >= half
            parts[side], sizes[side] = parts[side] * base + digit, sizes[side] * base
        left, right = parts
        for r in range(0, 8, 2):
            left = (left + self._round(kind, r, right)) % sizes[0]
            right = (right + self._round(kind, r + 1, left)) % sizes[1]
        left, right = divmod((left * sizes[1] + right + 1) % (sizes[0] * sizes[1]), sizes[1])
        for r in range(6, -1, -2):
            right = (right - self._round(kind, r + 1, left)) % sizes[1]
            left = (left - self._round(kind, r, right)) % sizes[0]
        out = []
        for value, own in ((right, bases[half:]), (left, bases[:half])):
            for base in reversed(own):
                value, digit = divmod(value, base)
                out.append(digit)
        return out[::-1]

    def characters(self, kind: str, text: str, place: Callable = _place) -> str:
        """``text`` with each known character replaced by one of its alphabet; case stays where it was."""
        known = [(i, *at) for i, c in enumerate(text) if (at := place(c.lower()[:1]))]
        new = self.permuted(kind, [at for _, _, at in known], [len(alphabet) for _, alphabet, _ in known])
        out = list(text)
        for (i, alphabet, _), at in zip(known, new):
            out[i] = alphabet[at].upper() if text[i].isupper() else alphabet[at]
        return "".join(out)

    def email(self, text: str) -> str:
        """Another name at another host of the same top-level domain."""
        name, _, host = text.rpartition("@")
        host, _, top = host.rpartition(".")
        new = self.characters("email", f"{name}@{host}")
        return f"{new}.{top}"

    def address(self, text: str) -> str:
        return ".".join(map(str, self.permuted("address", list(map(int, text.split("."))), [256] * 4)))

    def long_address(self, text: str) -> str:
        return self.characters("long address", text, _HEX_PLACE.get)

    def account(self, text: str) -> str:
        """The country stays, and the check digits are right."""
        new = self.characters("account", text[4:])
        number = "".join(str(int(c, 36)) for c in f"{new}{text[:2]}00" if c != " ")
        return f"{text[:2]}{98 - int(number) % 97:02}{new}"

    def phone(self, text: str) -> str:
        """The country code stays; coreferent spellings of a number keep the same digits."""
        code = re.match(r"\+\d{1,3}(?=\D)", text)
        start = code.end() if code else 0
        return text[:start] + self.characters("phone", text[start:])

    def card(self, text: str) -> str:
        """The check digit is right if it was."""
        digits = re.sub(r"\D", "", text)
        off = (int(digits[-1]) - _check_digit(digits[:-1])) % 10
        new = "".join(map(str, self.permuted("card", list(map(int, digits[:-1])), [10] * (len(digits) - 1))))
        new = iter(new + str((_check_digit(new) + off) % 10))
        return "".join(next(new) if c.isdigit() else c for c in text)

    def secret(self, text: str) -> str:
        is_hex = len(text) >= 16 and all(c in _HEX_PLACE for c in text.lower())
        return self.characters("secret", text, _HEX_PLACE.get if is_hex else _place)

    def first_name(self, text: str) -> str:
        names = next(names for names in FIRST_NAMES if text in names)
        return names[self.permuted(f"first {names[0]}", [names.index(text)], [len(names)])[0]]

    def last_name(self, text: str) -> str:
        return self.characters("last", text)


def _check_digit(digits: str) -> int:
    """By Luhn's rule."""
    doubled = [int(d) * 2 for d in digits[::-2]]
    return -(sum(d - 9 if d > 9 else d for d in doubled) + sum(map(int, digits[-2::-2]))) % 10


# A pattern, a string that every match holds (for a quick look), and the method that makes the surrogate. A group, if
# there is one, holds the entity.
KINDS: dict[str, tuple[re.Pattern, str, Callable]] = {
    "email": (re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), "@", Surrogates.email),
    "secret": (
        re.compile(r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b[\"']?\s*[=:]\s*[\"']?([^\s\"']{8,})"), "", Surrogates.secret
    ),
    "address": (
        re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"), ".", Surrogates.address
    ),
    "long_address": (
        re.compile(
            r"(?i)(?<![\w:])(?=[a-f:]*\d)(?:(?:[\da-f]{1,4}:){7}[\da-f]{1,4}|(?:[\da-f]{1,4}:){1,6}(?::[\da-f]{1,4}){1,6}"
            r"|(?:[\da-f]{1,4}:){1,7}:|::[\da-f]{1,4}(?::[\da-f]{1,4}){0,6})(?![\w:])"
        ), ":", Surrogates.long_address,
    ),
    "account": (
        re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?=(?:[A-Z ]*\d){8})(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)", re.ASCII), "", Surrogates.account
    ),
    "phone": (
        re.compile(
            r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
            r"|(?<![\w+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
        ), "", Surrogates.phone,
    ),
    "social": (re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"), "-", lambda s, text: s.characters("social", text)),
    "card": (re.compile(r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"), "", Surrogates.card),
}


def entities(text: str) -> Iterator[tuple[int, int, str]]:
    """``start, end, kind`` of the personal data in a text, in order and without overlap.

    A name counts after a title, from a listed first name on, or by the words around it; each of its words then counts
    wherever it stands in that text.
    """
    found: list[tuple[int, int, str]] = []
    has_digit = _DIGITS.search(text)
    for kind, (pattern, needs, _) in KINDS.items():
        if (has_digit or kind in ("email", "secret")) and needs in text:
            found += [(*m.span(m.lastindex or 0), kind) for m in pattern.finditer(text)]
    words = set(_WORD.findall(text))
    names = set()
    for needs, pattern in _NAMES:
        if not needs.isdisjoint(words):
            for m in pattern.finditer(text):
                names |= {w for w in m[1].split(" ") if not w.endswith(".") and not w[0].islower() and w not in TITLES}
    if names:
        again = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)")
        found += [(*m.span(), "first" if m[0] in _FIRST_SET else "last") for m in again.finditer(text)]
    end = 0
    for start, stop, kind in sorted(found, key=lambda x: (x[0], -x[1])):
        if start >= end:
            yield start, stop, kind
            end = stop


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of entities in it."""
    makers = {kind: make for kind, (_, _, make) in KINDS.items()} | {
        "first": Surrogates.first_name, "last": Surrogates.last_name
    }
    parts, at, kinds = [], 0, []
    given: dict[str, str] = {}  # surrogate to entity: two entities of a text must not meet in one
    for start, end, kind in entities(text):
        entity = text[start:end]
        new = makers[kind](surrogates, entity)
        while given.setdefault(new, entity) != entity:
            new = makers[kind](surrogates, new)
        parts += [text[at:start], new]
        at = end
        kinds.append(kind)
    return "".join([*parts, text[at:]]), kinds


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced, kinds`` (distinct, sorted, comma-joined).

    Finds e-mail addresses, secrets after a name such as token, IP addresses of
    both versions, phone, social security, card and bank account numbers (IBAN),
    and names of people after a title, with a listed first name, or between
    words such as "Dear" or "said".  All words of a name are replaced throughout
    its text.  Initials and first names that stand alone stay.  Under one
    ``key`` every table and run gives an entity the same surrogate.  Null texts
    stay null; texts without entities stay as they are.  Columns of ``docs``
    that have the name of a result give way.
    """
    surrogates = Surrogates(key)
    fields = "text string, n_replaced bigint, kinds string"

    def run(texts: pa.Array):
        rows = [replace_entities(t, surrogates) for t in texts.to_pylist()]
        return [
            pa.array([t for t, _ in rows], pa.string()), pa.array([len(k) for _, k in rows], pa.int64()),
            pa.array([",".join(sorted(set(k))) for _, k in rows], pa.string()),
        ]

    marked = docs.withColumn("_no_text", quoted("text").isNull())
    out = with_text_results(marked, text_udf(run, fields), fields)
    return out.withColumn("text", F.when(~F.col("_no_text"), F.col("text"))).select(*without(out, ["_no_text"]))
