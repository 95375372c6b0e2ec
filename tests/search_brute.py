"""Plain-Python twin of product analysis, BM25 ranking and the search log."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


class Analyzer:
    def __init__(self, rules):
        rules = sorted(rules, key=lambda r: r["rule_id"])
        self.words = sorted({r["line"].strip() for r in rules if r["kind"] == "user_word" and r["line"] and r["line"].strip()})
        alt = "|".join(regex.escape(w) for w in sorted(self.words, key=lambda w: (-len(w), w)))
        d = f"(?:{alt})"
        self.pat = regex.compile(f"{d}|\\p{{L}}+?(?={d}|[^\\p{{L}}]|$)|\\p{{Nd}}+?(?={d}|[^\\p{{Nd}}]|$)" if self.words
                                 else r"\p{L}+|\p{Nd}+")
        self.replace, self.equiv = {}, {}
        for r in rules:
            if r["kind"] != "synonym" or r["line"] is None:
                continue
            s = r["line"].strip()
            if not s or s.startswith("#"):
                continue
            if "=>" in s:
                src, tgt = s.split("=>", 1)
                t = " ".join(self.pat.findall(tgt.split(",")[0].strip()))
                for a in src.split(","):
                    a = " ".join(self.pat.findall(a.strip()))
                    if a and t:
                        self.replace.setdefault(a, t)
            else:
                members = list(dict.fromkeys(m for m in (" ".join(self.pat.findall(x.strip())) for x in s.split(",")) if m))
                for m in members:
                    self.equiv.setdefault(m, members)

    def positions(self, text):
        toks = self.pat.findall(text)
        out, i = [], 0
        while i < len(toks):
            pair = f"{toks[i]} {toks[i + 1]}" if i + 1 < len(toks) else None
            if pair is not None and (pair in self.replace or pair in self.equiv):
                out.append(self.replace.get(pair, pair))
                i += 2
            else:
                out.append(self.replace.get(toks[i], toks[i]))
                i += 1
        return out

    def terms(self, text):
        return [t for p in self.positions(text) for t in self.equiv.get(p, [p])]


def current_docs(folder):
    best = {}
    for r in read(folder, "product_docs"):
        k = (r["bulk_file"], r["line_no"])
        if r["doc_id"] not in best or k > (best[r["doc_id"]]["bulk_file"], best[r["doc_id"]]["line_no"]):
            best[r["doc_id"]] = r
    return best


def index(docs, an):
    post, dl = {}, {}
    for d, r in docs.items():
        if r["name"] is None:
            continue
        pos = an.positions(r["name"])
        dl[d] = len(pos)
        tf = Counter()
        for p in pos:
            for t in dict.fromkeys(an.equiv.get(p, [p])):
                tf[t] += 1
        post[d] = tf
    df = Counter(t for tf in post.values() for t in tf)
    n = len(dl)
    avgdl = sum(dl.values()) / n if n else 0.0
    return post, dl, df, n, avgdl


def rank(query, an, idx, k):
    post, dl, df, n, avgdl = idx
    terms = set(an.terms(query))
    scores = {}
    for d, tf in post.items():
        s, hit = 0.0, False
        for t in terms:
            if t in tf:
                hit = True
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * dl[d] / avgdl))
        if hit:
            scores[d] = round(s, 6)
    ranked = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
    return [(i + 1, d, s) for i, (d, s) in enumerate(ranked)]


def split_q(q):
    if q is None:
        return None, None
    if "/" in q:
        w, u = q.rsplit("/", 1)
        return w, u
    return q, None


def search_log(folder):
    an = Analyzer(read(folder, "analyzer_rules"))
    docs = current_docs(folder)
    idx = index(docs, an)
    seen, log, cache = set(), [], {}
    for r in read(folder, "search_requests"):
        if r["action"] != "search" or r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        word, user = split_q(r["q"])
        name = prd = None
        if word:
            if word not in cache:
                cache[word] = rank(word, an, idx, 1)
            if cache[word]:
                d = docs[cache[word][0][1]]
                name, prd = d["name"], d["prd_no"]
        ts = r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        log.append((r["request_id"], ts, user, word, name, prd))
    return log, an, docs, idx


def top_names(rows, k):
    c = Counter(rows)
    ranked = sorted(c.items(), key=lambda x: (-x[1], x[0]))[:k]
    return [(i + 1, n, h) for i, (n, h) in enumerate(ranked)]


def by_user(log):
    d = defaultdict(list)
    for r in log:
        d[r[2]].append(r)
    return d
