"""Text analysis for product search: a user dictionary and synonym rules.

The analyzer is compiled from the rules table into native Spark
expressions: one regular expression for tokens (dictionary words kept whole,
even inside unspaced text, then runs of letters or of digits) and literal
maps for the synonym rules, applied per text with an array fold. Rules and
dictionary are configuration, collected once; their size is checked.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 100_000
# Joins tokens while rules are matched; tokens are letter or digit runs, so it never occurs in one.
SEP = "\u0001"
# Tokens of fields without a configured analyzer: lower-cased letter/digit runs.
PLAIN_TOKEN = r"[\p{L}\p{N}]+"


@dataclass
class Analyzer:
    """Compiled dictionary and synonym rules."""

    words: list[str] = field(default_factory=list)
    replace: dict[str, str] = field(default_factory=dict)  # source (tokens joined by a space) -> target
    equivalent: dict[str, list[str]] = field(default_factory=dict)  # member -> all members

    def fingerprint(self) -> str:
        """Equal for equal rules only."""
        return hashlib.sha256(json.dumps([self.words, self.replace, self.equivalent]).encode()).hexdigest()[:16]

    @property
    def token_pattern(self) -> str:
        letters, digits = r"\p{L}", r"\p{Nd}"
        if not self.words:
            return f"{letters}+|{digits}+"
        dict_alt = "(?:" + "|".join(re.escape(w) for w in sorted(set(self.words), key=lambda w: (-len(w), w))) + ")"
        return (
            f"{dict_alt}"
            f"|{letters}+?(?={dict_alt}|[^{letters}]|$)"
            f"|{digits}+?(?={dict_alt}|[^{digits}]|$)"
        )

    def tokens(self, text: Column) -> Column:
        """Tokens of ``text``, case kept (NULL text gives NULL)."""
        return F.regexp_extract_all(text, F.lit(self.token_pattern), 0)

    @staticmethod
    def _map(d: dict) -> Column:
        keys = list(d)
        return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(d[k]) for k in keys]))

    def positions(self, toks: Column) -> Column:
        """Terms per position of a token array after replacement rules. Returns array<string>.

        Two-token sources are found first, left to right in one pass: the
        tokens are joined with a separator and one regular expression joins
        each matched pair into a single position (``a b``). Then every
        position that is a rule source takes the rule's target. ``toks`` should
        be a column reference (see :meth:`analyze`) so the tokenizer runs once.
        """
        one = dict(self.replace)
        pairs = [k for k in self.replace if " " in k] + [k for k in self.equivalent if " " in k and k not in self.replace]
        joined = F.array_join(toks, SEP)
        if pairs:
            pairs = sorted(set(pairs), key=lambda k: (-len(k), k))
            alts, firsts, seconds, g = [], [], [], 1
            for k in pairs:
                a, b = k.split(" ", 1)
                alts.append(f"({re.escape(a)}){SEP}({re.escape(b)})")
                firsts.append(f"${g}")
                seconds.append(f"${g + 1}")
                g += 2
            pattern = f"(?<=^|{SEP})(?:" + "|".join(alts) + f")(?={SEP}|$)"
            joined = F.regexp_replace(joined, F.lit(pattern), F.lit("".join(firsts) + " " + "".join(seconds)))
        parts = F.split(joined, SEP)
        if one:
            m = self._map(one)
            parts = F.transform(parts, lambda t: F.coalesce(F.try_element_at(m, t), t))
        return F.when(toks.isNull(), F.lit(None)).when(F.size(toks) == 0, F.array().cast("array<string>")).otherwise(parts)

    def analyze(self, df: DataFrame, text_col: str, out_col: str = "positions") -> DataFrame:
        """Add ``out_col``: the positions of ``text_col`` (tokenised once, then folded)."""
        tmp = f"_{out_col}_tokens"
        return df.withColumn(tmp, self.tokens(F.col(text_col))).withColumn(out_col, self.positions(F.col(tmp))).drop(tmp)

    def expand(self, position_term: Column) -> Column:
        """All terms a position holds: the term itself, or every member of its equivalence set."""
        if not self.equivalent:
            return F.array(position_term)
        keys = list(self.equivalent)
        m = F.map_from_arrays(
            F.array(*[F.lit(k) for k in keys]),
            F.array(*[F.array(*[F.lit(v) for v in self.equivalent[k]]) for k in keys]),
        )
        return F.coalesce(F.try_element_at(m, position_term), F.array(position_term))


def parse_rules(lines: list[tuple[str, str]]) -> Analyzer:
    """Build an analyzer from (kind, line) rows: ``user_word`` lines and ``synonym`` lines.

    Lines are trimmed; empty and ``#`` lines are skipped; for a source named
    twice, the first rule in the given order wins. ``a,b=>c`` replaces
    a or b with c; ``a,b,c`` makes the members equivalent. Sources are
    tokenised with the dictionary, so a source may be two tokens.
    """
    if len(lines) > MAX_RULES:
        raise ValueError(f"{len(lines)} analyzer rules exceed the {MAX_RULES} supported")
    words = sorted({ln.strip() for kind, ln in lines if kind == "user_word" and ln and ln.strip()})
    an = Analyzer(words=words)
    pat = re.compile(_python_pattern(words))

    def norm(s: str) -> str:
        return " ".join(pat.findall(s.strip()))

    for kind, ln in lines:
        if kind != "synonym" or ln is None:
            continue
        s = ln.strip()
        if not s or s.startswith("#"):
            continue
        if "=>" in s:
            src, tgt = s.split("=>", 1)
            target = norm(tgt.split(",")[0]) if tgt.strip() else ""
            for a in src.split(","):
                a = norm(a)
                if a and target:
                    an.replace.setdefault(a, target)
        else:
            members = [norm(m) for m in s.split(",") if norm(m)]
            for mbr in members:
                an.equivalent.setdefault(mbr, list(dict.fromkeys(members)))
    return an


def _python_pattern(words: list[str]) -> str:
    """Python twin of the token pattern, used only to tokenise the rule sources themselves."""
    letters, digits = r"[^\W\d_]", r"\d"
    if not words:
        return f"{letters}+|{digits}+"
    alt = "(?:" + "|".join(re.escape(w) for w in sorted(set(words), key=lambda w: (-len(w), w))) + ")"
    return f"{alt}|{letters}+?(?={alt}|[^\\w]|\\d|_|$)|{digits}+?(?={alt}|\\D|$)"


def load_analyzer(rules: DataFrame) -> Analyzer:
    """Collect the (small, size-checked) rules table and compile it."""
    n = rules.count()
    if n > MAX_RULES:
        raise ValueError(f"{n} analyzer rules exceed the {MAX_RULES} supported")
    rows = rules.orderBy("rule_id").select("kind", "line").collect()
    return parse_rules([(r["kind"], r["line"]) for r in rows])


def plain_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(PLAIN_TOKEN), 0)
