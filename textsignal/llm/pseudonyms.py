"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates, addresses and access keys are found by pattern and validated
(check digits, calendar, address ranges). Each is read as a number below the
count of values its format allows and sent through a keyed Feistel
permutation of that range. The pseudonym looks like the original, is valid
where the original was, and equal values get equal pseudonyms in every
document, so records stay linked. Who has the key can undo it. Only where
further digits follow a number can its pseudonym by chance be valid together
with them; then the text no longer shows where the number ended.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from textsignal.llm.shared import text_of
from textsignal.llm.words import slices
from textsignal.session import ship_package
from textsignal.sources.tables import table_path

ROUNDS = 8
LONG = 64       # signs from which on a value isn't handled as one number; only tokens and addresses are that long
FIRST_DAY = datetime.date(1900, 1, 1)
DAYS = (datetime.date(2100, 1, 1) - FIRST_DAY).days

# One scan finds all kinds; where two could start at one place, the first listed wins.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    "hex_token": r"(?<![A-Za-z0-9])[0-9a-f]{32,}(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "iso_date": r"(?<![\w-])\d{4}-\d\d-\d\d(?!\w|-\d)",
    "day_first_date": r"(?<![\w./])\d{1,2}([./])\d{1,2}\1\d{4}(?!\w|[./]\d)",
    "ip_address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "social_security": r"(?<![\w-])\d{3}-\d\d-\d{4}(?!\w|-\d)",
    "account": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\w)",
}
ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items())
                 .replace(r"([./])\d{1,2}\1", r"(?P<mark>[./])\d{1,2}(?P=mark)"), re.ASCII)
EACH = {kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()}
# What must not follow a value of each kind.
BEHIND = {kind: re.compile(pattern[pattern.rindex("(?!"):] if "(?!" in pattern else "", re.ASCII)
          for kind, pattern in PATTERNS.items()}
HINT = re.compile(r"[0-9@]|A[KS]IA")


class Permutation:
    """Keyed permutations of the numbers below any bound."""

    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()

    def _once(self, x: int, half: int, kind: bytes, back: bool) -> int:
        low = (1 << half) - 1
        left, right, size = x >> half, x & low, half // 8 + 1
        for i in range(ROUNDS)[::-1 if back else 1]:
            if back:
                left, right = right, left
            f = hashlib.blake2b(bytes([i]) + right.to_bytes(size, "big"), key=self.key, person=kind,
                                digest_size=min(64, size + 8)).digest()
            left ^= int.from_bytes(f, "big") & low
            if not back:
                left, right = right, left
        return left << half | right

    def __call__(self, x: int, bound: int, kind: str, valid: Callable[[int], bool] = lambda _: True,
                 back: bool = False) -> int:
        """The image of ``x``, or with ``back`` its origin, among the valid numbers below ``bound``.

        Values outside are walked over, which keeps this a permutation of the
        valid ones. ``x`` must be valid itself.
        """
        half = max(1, ((bound - 1).bit_length() + 1) // 2)
        person = hashlib.blake2b(f"{kind}:{bound:x}".encode(), digest_size=16).digest()
        while True:
            x = self._once(x, half, person, back)
            if x < bound and valid(x):
                return x


    def signs(self, places: list[int], sizes: list[int], kind: str, back: bool) -> list[int]:
        """The image of a long sequence of signs, given as their ``places`` among ``sizes`` choices each.

        The halves take turns: every sign of one moves on by an amount that
        depends on the whole other half. So all signs change, at a cost in proportion to their number.
        """
        half, person = len(places) // 2, hashlib.sha256(f"{kind}:{sizes}".encode()).digest()
        parts, limits = [places[:half], places[half:]], [sizes[:half], sizes[half:]]
        for i in range(ROUNDS)[::-1 if back else 1]:
            moved, other = parts[i % 2], parts[1 - i % 2]
            seed = hashlib.blake2b(person + bytes([i]) + bytes(other), key=self.key).digest()
            steps = hashlib.shake_256(seed).digest(4 * len(moved))
            parts[i % 2] = [(p + (-1 if back else 1) * int.from_bytes(steps[4 * j:4 * j + 4], "big")) % size
                            for j, (p, size) in enumerate(zip(moved, limits[i % 2]))]
        return parts[0] + parts[1]


def radix(sign: str) -> tuple[str, ...]:
    for signs in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        if sign in signs:
            return signs
    return sign


def permuted(text: str, permute: Permutation, kind: str, back: bool, classes: Callable[[str], str] = radix,
             valid: Callable[[str], bool] = lambda _: True) -> str:
    """Permute a string among those with a sign of the same class at each place."""
    sets = [classes(c) for c in text]
    if len(text) > LONG:
        places = permute.signs([s.index(c) for s, c in zip(sets, text)], [len(s) for s in sets], kind, back)
        return "".join(s[p] for s, p in zip(sets, places))
    bound, value = 1, 0
    for signs, c in zip(sets, text):
        bound, value = bound * len(signs), value * len(signs) + signs.index(c)

    def shown(x: int) -> str:
        out = []
        for signs in reversed(sets):
            x, digit = divmod(x, len(signs))
            out.append(signs[digit])
        return "".join(reversed(out))

    return shown(permute(value, bound, kind, lambda x: valid(shown(x)), back)) if bound > 1 else text


def luhn(digits: str) -> int:
    """The check digit for a card number without it."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def iban_check(country: str, rest: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{rest}{country}00')) % 97:02}"


def refilled(layout: str, signs: str) -> str:
    """Put new letters and digits into the places of the old ones."""
    new = iter(signs)
    return "".join(next(new) if c.isalnum() else c for c in layout)


def public(octets: list[int]) -> bool:
    a, b = octets[:2]
    return 0 < a < 224 and a not in (10, 127) and (a, b) not in ((192, 168), (169, 254)) and not (a == 172 and 16 <= b < 32)


def pseudonym(kind: str, found: str, permute: Permutation, back: bool = False) -> str | None:
    """The pseudonym of a match, or None if the match isn't a valid value of its kind."""
    bare = "".join(c for c in found if c.isalnum())
    if kind == "email":
        name, _, host = found.partition("@")
        host, dot, top = host.rpartition(".")
        return f"{permuted(name, permute, 'name', back)}@{permuted(host, permute, 'host', back)}{dot}{top}"
    if kind == "access_key":
        return found[:4] + permuted(found[4:], permute, kind, back, lambda c: "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    if kind == "hex_token":
        return permuted(found, permute, kind, back, lambda c: "0123456789abcdef")
    if kind == "iban":
        country, check, rest = bare[:2], bare[2:4], bare[4:]
        if iban_check(country, rest) != check:
            return None
        rest = permuted(rest, permute, kind + country, back)
        return refilled(found, country + iban_check(country, rest) + rest)
    if kind in ("iso_date", "day_first_date"):
        parts = [int(x) for x in re.split(r"[-./]", found)]
        try:
            day = (datetime.date(*(parts if kind == "iso_date" else parts[::-1])) - FIRST_DAY).days
        except ValueError:
            return None
        if not 0 <= day < DAYS:
            return None
        if kind == "iso_date":
            return (FIRST_DAY + datetime.timedelta(permute(day, DAYS, "date", back=back))).isoformat()
        # A day or month in one digit stays so, or the way back would not know of it.
        widths = [len(part) for part in re.split(r"[./]", found)[:2]]

        def fits(x: int) -> bool:
            date = FIRST_DAY + datetime.timedelta(x)
            return (widths[0] == 2 or date.day < 10) and (widths[1] == 2 or date.month < 10)

        short = "" if widths == [2, 2] else str(widths)
        new = FIRST_DAY + datetime.timedelta(permute(day, DAYS, f"date{short}", fits, back))
        return f"{new.day:0{widths[0]}}{found[-5]}{new.month:0{widths[1]}}{found[-5]}{new.year:04}"
    if kind == "ip_address":
        octets = [int(x) for x in found.split(".")]
        if max(octets) > 255:
            return None
        same_kind = lambda x: public(list(x.to_bytes(4, "big"))) == public(octets)
        new = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, f"{kind}{public(octets)}", same_kind, back)
        return ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "account":
        if luhn(bare[:-1]) != int(bare[-1]):
            return None
        body = bare[0] + permuted(bare[1:-1], permute, "card", back)
        return refilled(found, body + str(luhn(body)))
    if kind == "social_security":
        usual = lambda x: x[:3] not in ("000", "666") and x[0] != "9" and x[3:5] != "00" and x[5:] != "0000"
        return refilled(found, permuted(bare, permute, kind, back, valid=usual)) if usual(bare) else None
    # A phone number: the country's code stays, and so does whether the number begins with 0 or 1.
    code = re.match(r"\+(1|7|[2-9]\d)", found)
    code = code[1] if code else ""
    rest, low = bare[len(code):], bare[len(code)] in "01"
    return refilled(found, code + permuted(rest, permute, "phone", back, valid=lambda x: (x[0] in "01") == low))


def readings(text: str, start: int, first: str) -> Iterator[tuple[str, int]]:
    """Kinds and ends of all matches that begin at ``start``: from kind ``first`` on, long ones before short ones.

    Accounts with both blanks and hyphens come last: they are mostly two values side by side.
    """
    mixed = []
    for kind in list(PATTERNS)[list(PATTERNS).index(first):]:
        end = len(text)
        while match := EACH[kind].match(text, start, end):
            # The pattern takes ``end`` for the end of the text, so what follows is looked at here.
            if BEHIND[kind].match(text, match.end()):
                if kind == "account" and " " in match[0] and "-" in match[0]:
                    mixed.append((kind, match.end()))
                else:
                    yield kind, match.end()
            end = match.end() - 1
    yield from mixed


def replace_all(text: str, permute: Permutation, back: bool = False) -> tuple[str, int]:
    """The text with every valid value replaced, and how many there were.

    A match can run on into a neighbouring number and so fail its check.
    Then its other readings are tried, and after them the places inside it.
    """
    if not HINT.search(text):
        return text, 0
    parts, count, done, at = [], 0, 0, 0
    while match := ANY.search(text, at):
        start = match.start()
        at = start + 1
        for kind, end in readings(text, start, next(k for k in PATTERNS if match[k] is not None)):
            new = pseudonym(kind, text[start:end], permute, back)
            if new is not None:
                parts += text[done:start], new
                count, done, at = count + 1, end, end
                break
    return "".join(parts) + text[done:], count


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and ``n_replaced`` for every document.

    Texts without personal data come back unchanged, null texts as empty ones.
    The result depends only on the text and the key.
    """
    ship_package(docs.sparkSession)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key)
        for batch in slices(batches):
            texts, counts = zip(*(replace_all(t.as_py(), permute) for t in batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                             names=["doc_id", "text", "n_replaced"])

    return text_of(docs, id_col, text_col).mapInArrow(replace, "doc_id long, text string, n_replaced long")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced, under the key that the session names.

    Set ``spark.textsignal.pseudonymKey`` to a secret of your own to undo the pseudonyms
    or to get the same ones again. Where it is unset, a random key is drawn for this session and nobody can undo them.
    """
    if (key := spark.conf.get("spark.textsignal.pseudonymKey", None)) is None:
        key = secrets.token_hex(32)
        spark.conf.set("spark.textsignal.pseudonymKey", key)
    return pseudonymize(spark.read.parquet(table_path(data_dir, "documents")), key)
