"""Accept or reject web addresses by host rules and a weighted term vocabulary.

Rules name a host and the start of a path; they decide first. Addresses without
a matching rule are scanned once with an Aho-Corasick automaton: one strict term
rejects, soft terms reject when enough different ones occur.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Terms that reject an address on their own, and terms that only add suspicion.
STRICT_TERMS = (
    "casino", "porn", "porno", "xxx", "viagra", "cialis", "escort", "escorts", "hentai", "camgirls",
    "cheap-pills", "spam-farm", "free-money", "warez", "sportsbook", "phishing", "malware",
)
SOFT_TERMS = {
    "adult": 1, "bet": 1, "betting": 1, "bonus": 1, "cheap": 1, "click": 1, "crack": 1, "dating": 1, "deal": 1,
    "drugs": 1, "free": 1, "gamble": 1, "jackpot": 1, "keygen": 1, "loan": 1, "loans": 1, "lottery": 1,
    "pills": 1, "poker": 1, "prize": 1, "sex": 1, "slots": 1, "spam": 1, "torrent": 1, "win": 1, "winner": 1,
}


class HostRule(NamedTuple):
    """``verdict`` for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def label(self) -> str:
        return self.host + self.path


def _longest_rule(host: str, path: str, rules: Mapping[str, Sequence[HostRule]]) -> HostRule | None:
    best = None
    while host:
        for rule in rules.get(host, ()):
            if path.startswith(rule.path) and (best is None or len(rule.label) > len(best.label)):
                best = rule
        host = host.partition(".")[2]
    return best


def _terms(url: str, automaton) -> tuple[int, set[str]]:
    """Strict hits, and the different soft terms, that stand as whole words."""
    strict, soft = 0, set()
    for end, (term, is_strict) in automaton.iter(url):
        start = end - len(term) + 1
        if (start and url[start - 1].isalnum()) or url[end + 1:end + 2].isalnum():
            continue
        if is_strict:
            strict += 1
        else:
            soft.add(term)
    return strict, soft


def judge_urls(
    pages: DataFrame,
    rules: Sequence[HostRule],
    url: str = "url",
    strict: Sequence[str] = STRICT_TERMS,
    soft: Mapping[str, int] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """Add ``host, path, rule, verdict, strict_hits, soft_weight`` to ``pages``.

    The host is the part after the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path runs from there to ``?``, ``#`` or the end.
    A null address or one without ``://`` has both empty and is allowed unless its
    text holds rejected terms. Of several matching rules the longest wins (then
    the one with the longer host). Soft terms reject when the weights of the
    different ones found reach ``soft_limit``. Columns of the same names are
    replaced; rows are never dropped.
    """
    by_host: dict[str, list[HostRule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    terms = {t: (t, False) for t in soft} | {t: (t, True) for t in strict}

    @F.pandas_udf("rule string, verdict string, strict_hits int, soft_weight int")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, value in terms.items():
            automaton.add_word(term, value)
        if terms:
            automaton.make_automaton()
        for hosts, paths, urls in batches:
            out = []
            for host, path, text in zip(hosts, paths, urls):
                rule = _longest_rule(host, path, by_host)
                hits, found = _terms(text, automaton) if terms else (0, set())
                weight = sum(soft[t] for t in found)
                own = BLOCK if hits or weight >= soft_limit else ALLOW
                out.append((rule and rule.label, rule.verdict if rule else own, hits, weight))
            yield pd.DataFrame(out, columns=["rule", "verdict", "strict_hits", "soft_weight"])

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1), upper, lower)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    judged = judge(host, path, F.lower(text))
    made = {"host": host, "path": path}
    made |= {c: judged[c] for c in ("rule", "verdict", "strict_hits", "soft_weight")}
    return pages.withColumns(made)
