"""Secret scanning: one Aho-Corasick pass for keywords, then anchored patterns, then checksums."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from spectadeck.llm import checksums
from spectadeck.llm.tasks import Columns, map_partitions, split_batches
from spectadeck.llm.text import build_byte_class_table

REDACTION_PLACEHOLDER = "<SECRET>"

_RESULT_SCHEMA = """doc_id long, secrets array<struct<kind: string, start: long, end: long,
    verified: boolean>>, redacted string"""


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose `pattern` is tried only where one of its `keywords` starts.

    Keywords are lowercase ASCII and match case-insensitively. A rule without keywords describes a
    character class, and is tried at each run of at least `min_length` such characters. The secret
    value is the `secret` capture group, or else the whole match; it must have at least `min_length`
    characters and pass `checksum`.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    verified: bool


# The formats are those that the issuers publish for secret scanning.
RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", (), r"[0-9a-f]+", min_length=24),
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        checksum=checksums.has_base62_crc32,
    ),
    SecretRule(
        "npm_token",
        ("npm_",),
        r"\bnpm_[A-Za-z0-9]{36}\b",
        checksum=checksums.has_base62_crc32,
    ),
    SecretRule(
        "grafana_token",
        ("glsa_",),
        r"\bglsa_[A-Za-z0-9]{32}_[0-9a-f]{8}\b",
        checksum=checksums.has_hex_crc32,
    ),
    SecretRule(
        "age_key",
        ("age-secret-key-1",),
        r"\bAGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        checksum=checksums.is_bech32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        r"\b[xyzt]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        checksum=checksums.is_base58check,
    ),
    SecretRule(
        "card_number",
        ("card", "visa", "mastercard", "amex"),
        r"\b(?i:card|visa|mastercard|amex)\b[^0-9\n]{1,16}(?P<secret>[2-6](?:[ -]?\d){12,18})\b",
        checksum=checksums.passes_luhn,
    ),
    SecretRule(
        "iban",
        ("iban",),
        r"\b(?i:iban)[ :=]{1,4}"
        r"(?P<secret>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d[A-Z0-9]{0,2})?)\b",
        checksum=checksums.passes_mod97,
    ),
    SecretRule(
        "web_token",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{3,}+\.[\w-]{16,}",
        checksum=checksums.has_jose_header,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN (?P<name>[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:(?:[^-]|-(?!----))*+-----END (?P=name)-----|(?:\s+[A-Za-z0-9+/=]{16,})+)",
    ),
    SecretRule(
        "url_password", ("://",), r"://[^\s/:@]{1,128}:(?P<secret>[^\s/@]{1,256})@", 3
    ),
    SecretRule("bearer", ("bearer ",), r"\b(?i:bearer) +(?P<secret>[\w.~+/-]+=*)", 24),
    SecretRule("temporary_access", ("asia",), r"\bASIA[A-Z2-7]{16}\b"),
    SecretRule("github_pat", ("github_pat_",), r"\bgithub_pat_\w{82}\b"),
    SecretRule("gitlab_token", ("glpat-",), r"\bglpat-[\w-]{20,}"),
    SecretRule("slack_token", ("xox",), r"\bxox[abprs]-\d+-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "stripe_key", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"
    ),
    SecretRule("google_key", ("aiza",), r"\bAIza[\w-]{35}(?![\w-])"),
    SecretRule("sendgrid_key", ("sg.",), r"\bSG\.[\w-]{22}\.[\w-]{43}(?![\w-])"),
    SecretRule("pypi_token", ("pypi-ag",), r"\bpypi-Ag[\w-]{60,}"),
)


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan every text for secrets, in one pass and without a shuffle.

    Returns `doc_id` and
    - `secrets`: `kind`, `start` and `end` in code points, and whether a checksum `verified` it,
      ordered by start and then by rule. Per rule, matches are leftmost and do not overlap; one
      that is too short or fails its checksum is dropped, but still consumes its characters;
    - `redacted`: the text with all secrets replaced, or null if it has none.

    Each row is scanned independently, even if its id is null or duplicated. A null or empty text
    has no secrets, and other columns are ignored.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scanner = SecretScanner(rules)
        for chunk in split_batches(batches):
            texts = chunk["text"].fill_null("").to_pylist()
            secrets = list(map(scanner.find, texts))
            redacted = [
                redact(*pair) if pair[1] else None for pair in zip(texts, secrets)
            ]
            yield {"doc_id": chunk["doc_id"], "secrets": secrets, "redacted": redacted}

    text = make_valid_utf8(col("text").cast("string"))
    texts = docs.select(col("doc_id").cast("long"), text)
    return map_partitions(texts.toDF("doc_id", "text"), scan_partition, _RESULT_SCHEMA)


def redact(text: str, secrets: Sequence[Secret]) -> str:
    parts, last_end = [], 0
    for secret in secrets:
        if secret.start >= last_end:
            parts += [text[last_end : secret.start], REDACTION_PLACEHOLDER]
        last_end = max(last_end, secret.end)
    return "".join([*parts, text[last_end:]])


class SecretScanner:
    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        self._runs = {}
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                entries = self._keywords.get(keyword, [])
                self._keywords.add_word(keyword, [*entries, (rule_index, len(keyword))])
            if not rule.keywords:
                self._runs[rule_index] = build_byte_class_table(rule.pattern.encode())
        self._keywords.make_automaton()

    def find(self, text: str) -> list[Secret]:
        secrets = []
        for rule_index, starts in sorted(self._places_to_try(text).items()):
            rule = self._rules[rule_index]
            pattern = self._patterns[rule_index]
            last_end = 0
            for start in sorted(starts):
                if start < last_end or not (match := pattern.match(text, start)):
                    continue
                last_end = match.end()
                secret = match.groupdict().get("secret", match[0])
                if len(secret) >= rule.min_length and (
                    not rule.checksum or rule.checksum(secret)
                ):
                    secrets.append(
                        Secret(rule.kind, start, last_end, rule.checksum is not None)
                    )
        return sorted(secrets, key=lambda secret: secret.start)

    def _places_to_try(self, text: str) -> dict[int, list[int]]:
        # Encode one byte per code point, so that byte offsets match offsets in the original text.
        ascii_bytes = text.encode("ascii", "replace")
        starts_by_rule = defaultdict(list)
        for end_index, entries in (
            self._keywords.iter(ascii_bytes.lower().decode()) if self._keywords else ()
        ):
            for rule_index, length in entries:
                starts_by_rule[rule_index].append(end_index + 1 - length)
        for rule_index, class_table in self._runs.items():
            flags = b"\0" + ascii_bytes.translate(class_table)
            run_prefix = b"\0" + b"\1" * self._rules[rule_index].min_length
            start = -1
            while (start := flags.find(run_prefix, start + 1)) >= 0:
                starts_by_rule[rule_index].append(start)
        return starts_by_rule
