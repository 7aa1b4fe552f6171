"""Scan texts for credentials.

A single Aho-Corasick automaton finds the keywords of all rules in one pass. A rule's regular expression
is only evaluated anchored at a keyword hit, and a match is reported if it passes the rule's validation,
which for many token formats verifies an embedded checksum. The scan is a projection and needs no shuffle.
"""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from riskfuse.llm.batches import apply_text_udf

# Alphabets of three standard encodings, and the generator of the Bech32 checksum (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keyword matching lowercases the text and maps every hex digit to "0", so a run of hex digits can be a keyword.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Every match of its ASCII ``pattern`` must start with one of its ``keywords``, ignoring case.

    An optional capture group named ``value`` marks the secret itself when the match includes surrounding context.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    check: Callable[[str], bool] = bool


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_valid_crc32(token: str) -> bool:
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], _BASE62) == zlib.crc32(body[:-6].encode())


def _is_base58check(key: str) -> bool:
    decoded = _decode_base_n(key, _BASE58)
    raw = decoded.to_bytes((decoded.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _is_bech32(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    checksum, prefix_bytes = 1, prefix.encode()
    for value in [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(_BECH32.index, data),
    ]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def _has_jwt_alg_header(token: str) -> bool:
    header = token.partition(".")[0]
    return len(header) % 4 != 1 and b'"alg"' in base64.urlsafe_b64decode(header + "==")


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 8,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda value: len(value) >= 16),
    SecretRule("hex", ("0" * 32,), r"[0-9a-f]{32,}"),
)

# Published token formats whose checksum or structure filters out false positives.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        _has_valid_crc32,
    ),
    SecretRule("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", _has_valid_crc32),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"\bAGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}\b",
        _is_bech32,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE58}]{{107}}\b",
        _is_base58check,
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}",
        _has_jwt_alg_header,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,10})-----(?:[^-]|-(?!----)){32,}+-----END \1-----",
    ),
)


def _normalize_ascii(ascii_text: str) -> str:
    return ascii_text.encode().translate(_NORMALIZATION_TABLE).decode()


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in map(_normalize_ascii, rule.keywords):
                self._keywords.add_word(
                    keyword,
                    (*self._keywords.get(keyword, ()), (len(keyword), rule_index)),
                )
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int, int]]:
        # Encode each code point as one byte so that offsets match the original text.
        text = text.encode("ascii", "replace").decode()
        hits = self._keywords.iter(_normalize_ascii(text))
        findings = []
        last_match_end = [0] * len(self._rules)
        for start, rule_index in sorted(
            (end + 1 - length, rule_index)
            for end, entries in hits
            for length, rule_index in entries
        ):
            if start >= last_match_end[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                last_match_end[rule_index], rule = match.end(), self._rules[rule_index]
                value_group = match.re.groupindex.get("value", 0)
                if rule.check(match[value_group]):
                    findings.append(
                        (rule.kind, start, match.end(), match.start(value_group))
                    )
        return findings


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Return each ``doc_id`` with the ``secrets`` in its ``text``, or an empty list if the text is null or has none.

    Each secret has a ``kind`` and spans the code points from ``start`` to ``end`` (exclusive); the part to redact
    begins at ``value_start``. Secrets are sorted by start, then by rule order. Each rule selects its leftmost
    non-overlapping matches before validating them. Matches from different rules may overlap.

    Each row is scanned independently and in full, including duplicates and rows with a null id.
    Other columns are ignored, and empty input returns no rows.
    """
    if not rules or not all(rule.keywords for rule in rules):
        raise ValueError("a scan needs rules, and each rule a keyword")

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_SecretScanner(rules).spans, texts.to_pylist()), pa.list_(_SPAN_TYPE)
        )

    secrets = apply_text_udf(
        scan, "array<struct<kind: string, start: long, end: long, value_start: long>>"
    )
    return docs.select("doc_id", secrets.alias("secrets"))
