"""URL filtering by address rules and a weighted vocabulary.

A rule allows or blocks a host with all its subdomains, from a path prefix on; of
the rules that fit a URL the longest decides.  Every other URL is judged by its
words: an Aho-Corasick automaton finds all vocabulary terms in one pass, a term
counts only between non-alphanumeric characters, and one strict term or
``soft_limit`` different soft terms block the URL.

A URL without ``://`` has an empty host and path, so no rule fits it, but its words are
judged like all others.  A null URL is allowed.  Rows are judged one by one: repeated rows get the same verdict.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from weekcast.llm.frames import add_columns
from weekcast.llm.words import lower_ascii

# Terms of adult, gambling, malware, advertising and junk-shop addresses in English,
# German, French and Spanish.  One strict term is proof enough; soft terms also occur in
# harmless addresses.  An entry lists the forms of one term, which count once.
STRICT_TERMS = (
    "porn porns", "porno pornos", "pornhub", "pornography pornographic pornographie pornografie pornografia", "pornstar pornstars", "xxx", "xvideos", "xnxx",
    "x-rated xrated", "adult-x adult-xxx", "adult-video adult-videos", "adult-movie adult-movies", "adult-chat", "adult-site adult-sites", "hentai", "milf milfs",
    "camgirls camgirl", "sexcam sexcams", "sexchat", "sexshop sexshops", "escorts", "casino casinos kasino kasinos", "spielothek", "sportwetten", "bookmaker bookmakers",
    "viagra", "cialis", "levitra", "warez", "keygen keygens", "malware", "phishing", "spyware", "ransomware", "adserver adservers", "doubleclick", "popunder popunders",
)
SOFT_TERMS = (
    "adult adults", "sex sexe sexo", "sexy", "nude nudes nudity", "naked nackt desnuda desnudas", "erotic erotica erotik erotique erotico", "escort", "fetish", "webcam webcams",
    "dating", "hookup hookups", "singles", "bet bets", "betting", "wetten", "paris-sportifs", "apuestas apuesta", "gambling gamble", "poker", "slots slot", "roulette ruleta",
    "blackjack", "bingo", "jackpot jackpots", "lottery lotteries lotto loterie loteria", "bonus bonuses", "pills pill pillen pilules pastillas", "pharmacy pharmacies",
    "cheap cheapest billig pas-cher barato baratos", "discount discounts", "replica replicas replika", "loan loans kredit kredite prestamo prestamos", "payday",
    "crack cracks cracked", "serials", "torrent torrents", "free kostenlos gratis gratuit gratuits gratuite", "download downloads telecharger descargar", "winner winners gewinner ganador",
    "prize prizes", "gewinnspiel gewinnspiele", "spam spams", "farm farms", "clickbait", "popup popups", "ad ads advert adverts", "adtech", "banner banners",
    "track tracks tracker trackers tracking", "pixel pixels", "click clicks", "affiliate affiliates", "werbung publicite publicidad",
)
SOFT_LIMIT = 2


class Rule(NamedTuple):
    """``host`` without a leading dot, ``path`` from its slash on, and the verdict: allow or block."""

    host: str
    path: str
    verdict: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path of a URL; A-Z of the host are lower-cased."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:]
    stop = min((i for i in map(path.find, "?#") if i >= 0), default=len(path))
    return lower_ascii(rest[:end]), path[:stop]


class UrlJudge:
    """Rules by host and the automaton of the vocabulary."""

    def __init__(self, rules: list[Rule], strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT):
        self.rules = defaultdict(list)
        for rule in rules:
            self.rules[rule.host].append(rule)
        self.soft_limit = soft_limit
        self.terms = ahocorasick.Automaton()
        for terms, is_strict in ((soft, False), (strict, True)):  # a form in both lists is strict
            for forms in map(str.split, terms):
                for form in forms:
                    self.terms.add_word(form, (len(form), forms[0], is_strict))
        if len(self.terms):
            self.terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits."""
        labels = host.split(".")
        fitting = [rule for i in range(len(labels)) for rule in self.rules.get(".".join(labels[i:]), ()) if path.startswith(rule.path)]
        return max(fitting, key=lambda r: (len(r.host) + len(r.path), r), default=None)

    def hits(self, url: str | None) -> tuple[list[str], list[str]]:
        """The different strict and soft terms of which a form stands alone in the URL, sorted."""
        found: tuple[set[str], set[str]] = (set(), set())
        text = lower_ascii(url or "")
        for last, (size, term, strict) in self.terms.iter(text) if len(self.terms) else ():
            before, after = text[last - size:last - size + 1] if last >= size else "", text[last + 1:last + 2]
            if not before.isalnum() and not after.isalnum():
                found[0 if strict else 1].add(term)
        return sorted(found[0]), sorted(found[1])

    def judge(self, url: str | None) -> dict:
        host, path = split_url(url)
        rule = self.rule(host, path) if host else None
        strict, soft = self.hits(url)
        blocked = rule.verdict == "block" if rule else bool(strict) or len(soft) >= self.soft_limit
        return {"host": host, "path": path, "rule": rule and rule.host + rule.path, "verdict": "block" if blocked else "allow",
                "strict_terms": strict, "soft_terms": soft}


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", **vocabulary) -> DataFrame:
    """``pages`` with host, path, the deciding rule, the verdict and the vocabulary terms found."""
    tables = pages.sparkSession.sparkContext.broadcast((rules, vocabulary))
    made: list[UrlJudge] = []  # one automaton per task

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not made:
            made.append(UrlJudge(tables.value[0], **tables.value[1]))
        rows = [made[0].judge(u) for u in batch.column(url).to_pylist()]
        words = pa.list_(pa.string())
        return {name: pa.array([r[name] for r in rows], words if name.endswith("terms") else pa.string())
                for name in ("host", "path", "rule", "verdict", "strict_terms", "soft_terms")}

    return add_columns(pages, compute, "host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>")
