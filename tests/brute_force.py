"""A small, slow, obviously-correct model of the catalog jobs in plain Python.

It reads the input tables with pyarrow and computes every job with dicts and
loops, using Python's own JSON reader and Unicode tables.  The tests run the
Spark jobs and this model on the same small folders and compare the rows.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

STOP_WORDS = {"publisher", "publishers", "pub", "limited", "ltd", "press", "inc", "corp", "co", "s"}
DOTTED = {"inc", "corp", "co"}


def read(folder, name):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def loads_object(text):
    """The dict a text holds, or None when it is not exactly one JSON object."""
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def is_word_char(c):
    return c == "_" or unicodedata.category(c)[0] in "LN"


def canon(text):
    if text is None:
        return "null"
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return "raw:" + text


# --- keys ------------------------------------------------------------------


def keys(folder):
    out = []
    for r in read(folder, "isbn_lines"):
        k = r["line"].strip()
        if k:
            out.append((r["line_id"], k, r["line"]))
    return out


def first_seq(folder):
    firsts = {}
    for seq, k, _ in keys(folder):
        if k not in firsts or seq < firsts[k]:
            firsts[k] = seq
    return firsts


def store(folder):
    return {r["isbn"]: r["payload"] for r in read(folder, "book_cache")}


# --- responses -------------------------------------------------------------


def decisive(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def entry_of(body, isbn):
    obj = loads_object(body)
    if obj is None:
        return "unparseable", None
    e = obj.get("ISBN:" + isbn)
    if not isinstance(e, dict):
        return "no_entry", None
    if not e:
        return "empty_entry", None
    return "usable", e


def responses(folder, name, until=None):
    return [r for r in read(folder, name) if until is None or r["fetched_at"] < until]


def unwrap(folder, until=None):
    out = {}
    for isbn, r in decisive(responses(folder, "lookup_responses", until), "isbn").items():
        kind, e = entry_of(r["body"], isbn)
        out[isbn] = (r["response_id"], json.dumps(e) if (r["ok"] and kind == "usable") else None)
    return out


def merged(folder, until=None):
    details = decisive(responses(folder, "detail_responses", until), "record_key")
    out = {}
    for isbn, (_rid, payload) in unwrap(folder, until).items():
        if payload is None:
            out[isbn] = None
            continue
        p = json.loads(payload)
        if "key" not in p:
            out[isbn] = payload
            continue
        k = p["key"]
        k = None if k is None else (k if isinstance(k, str) else json.dumps(k))
        d = details.get(k)
        if d is None:
            continue
        body = loads_object(d["body"])
        if not d["ok"] or body is None:
            out[isbn] = None
            continue
        p["last_modified"] = body.get("last_modified", {})
        p["description"] = body.get("description", {})
        out[isbn] = json.dumps(p)
    return out


def new_entries(folder):
    st = store(folder)
    m = merged(folder)
    return {k: m[k] for k in first_seq(folder) if k not in st and k in m}


def snapshot_diff(folder, moment):
    """Entries that an update with all responses adds to the store as updated at ``moment``."""
    early, m = merged(folder, moment), merged(folder)
    first = store(folder) | {k: early[k] for k in first_seq(folder) if k in early and k not in store(folder)}
    return [(k, m[k]) for k in first_seq(folder) if k not in first and k in m]


def isbn_form(k):
    if re.fullmatch(r"[0-9]{13}", k) and sum(int(c) * (1 if i % 2 == 0 else 3) for i, c in enumerate(k)) % 10 == 0:
        return "isbn13"
    if re.fullmatch(r"[0-9]{9}[0-9Xx]", k) and sum((10 if c in "Xx" else int(c)) * (10 - i) for i, c in enumerate(k)) % 11 == 0:
        return "isbn10"
    return "invalid"


def isbn13(k):
    bare = "".join(c for c in k if c.isascii() and c.isalnum())
    if isbn_form(bare) == "isbn10":
        return next(x for x in (f"978{bare[:9]}{d}" for d in range(10)) if isbn_form(x) == "isbn13")
    return bare if isbn_form(bare) == "isbn13" else None


def equivalents(folder):
    held = store(folder)
    known = {k: p for k, p in (merged(folder) | held).items() if p is not None}
    out = []
    for k in first_seq(folder):
        same = sorted(x for x in known if isbn13(k) is not None and isbn13(x) == isbn13(k))
        source = k if k in known else (same[0] if same else None)
        out.append((k, isbn13(k), source, known.get(source)))
    return out


def recovered(folder):
    misses = {k for k, p in (store(folder) | new_entries(folder)).items() if p is None}
    usable = [r for r in read(folder, "lookup_responses") if r["isbn"] in misses and r["ok"] and entry_of(r["body"], r["isbn"])[0] == "usable"]
    records = decisive([r for r in read(folder, "detail_responses") if r["ok"] and loads_object(r["body"])], "record_key")
    out = []
    for k, r in decisive(usable, "isbn").items():
        p = entry_of(r["body"], k)[1]
        if isinstance(p.get("key"), str) and p["key"] in records:
            body = loads_object(records[p["key"]]["body"])
            p |= {"last_modified": body.get("last_modified", {}), "description": body.get("description", {})}
        out.append((k, r["response_id"], json.dumps(p)))
    return out


def failure_waits(folder):
    by_isbn = defaultdict(dict)
    for r in read(folder, "lookup_responses"):
        by_isbn[r["isbn"]][r["response_id"]] = r
    waits, n_failed = defaultdict(list), Counter()
    for rows in by_isbn.values():
        rows = sorted(rows.values(), key=lambda r: (r["fetched_at"], r["response_id"]))
        for i, r in enumerate(rows):
            if not r["ok"]:
                kind = "timeout" if r["http_status"] is None else str(r["http_status"])
                n_failed[kind] += 1
                after = next((x for x in rows[i + 1 :] if x["ok"]), None)
                if after:
                    waits[kind].append((after["fetched_at"] - r["fetched_at"]).total_seconds())
    p90 = lambda w: sorted(w)[-(-9 * len(w) // 10) - 1] if w else None
    return [(k, n, len(waits[k]), statistics.median(waits[k]) if waits[k] else None, p90(waits[k])) for k, n in n_failed.items()]


def history(folder):
    by_isbn = defaultdict(dict)
    for r in read(folder, "lookup_responses"):
        if r["ok"] and loads_object(r["body"]) is not None:
            by_isbn[r["isbn"]][r["response_id"]] = r
    out = []
    for isbn, rows in by_isbn.items():
        versions = []
        for r in sorted(rows.values(), key=lambda r: (r["fetched_at"], r["response_id"])):
            kind, entry = entry_of(r["body"], isbn)
            payload = entry if kind == "usable" else None
            if versions and versions[-1][1] == payload:
                versions[-1][2] += 1
            else:
                versions.append([r["fetched_at"], payload, 1])
        for i, (start, payload, n) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((isbn, i + 1, start, end, None if payload is None else json.dumps(payload), n))
    return out


def compact_logs(folder):
    out = set()
    for log, name, key in (("lookup", "lookup_responses", "isbn"), ("detail", "detail_responses", "record_key")):
        rows = read(folder, name)
        holds = lambda r: entry_of(r["body"], r[key])[0] == "usable" if log == "lookup" else bool(loads_object(r["body"]))
        for chosen in (rows, [r for r in rows if r["ok"] and holds(r)]):
            out |= {(log, r["response_id"], k) for k, r in decisive(chosen, key).items()}
    return list(out)


# --- flattening ------------------------------------------------------------


def _names(v):
    if not isinstance(v, list):
        return []
    return [e["name"] for e in v if isinstance(e, dict) and isinstance(e.get("name"), str) and e["name"] != ""]


def flatten(payload):
    p = loads_object(payload) or {}
    ids = p.get("identifiers")
    gr = ids.get("goodreads") if isinstance(ids, dict) else None
    lm = p.get("last_modified")
    d = p.get("description")
    if isinstance(d, str):
        desc = d
    elif isinstance(d, dict) and isinstance(d.get("value"), str):
        desc = d["value"]
    else:
        desc = ""
    first = ""
    if isinstance(p.get("excerpts"), list):
        for e in p["excerpts"]:
            if isinstance(e, dict) and e.get("first_sentence") is True and isinstance(e.get("text"), str) and e["text"]:
                first = e["text"]
                break
    pages = p.get("number_of_pages")
    ok_pages = isinstance(pages, int) and not isinstance(pages, bool) and -(2**63) <= pages < 2**63
    return {
        "title": p.get("title") if isinstance(p.get("title"), str) else None,
        "authors": _names(p.get("authors")),
        "publishers": _names(p.get("publishers")),
        "publish_date_raw": p.get("publish_date") if isinstance(p.get("publish_date"), str) else None,
        "number_of_pages": pages if ok_pages else None,
        "goodreads_ids": [x for x in gr if isinstance(x, str)] if isinstance(gr, list) else [],
        "last_modified_raw": lm.get("value") if isinstance(lm, dict) and isinstance(lm.get("value"), str) else None,
        "description": desc,
        "first_sentence": first,
    }


def informative(f):
    return bool(
        f["title"]
        or f["authors"]
        or f["publishers"]
        or f["goodreads_ids"]
        or f["publish_date_raw"]
        or f["last_modified_raw"]
        or f["number_of_pages"]
        or f["description"]
        or f["first_sentence"]
    )


MONTHS = {m.lower(): i for i, m in enumerate(calendar.month_name) if m}
ABBR = {m[:3]: i for m, i in MONTHS.items()}


def date_candidates(raw):
    """(pattern index, date or None) for each of the seven patterns the text matches."""
    t = raw.strip() if raw is not None else ""
    out = []

    def mk(y, m, d):
        try:
            return dt.date(int(y), int(m), int(d))
        except ValueError:
            return None

    parts = t.split(" ")
    if len(parts) == 3 and parts[1].endswith(",") and re.fullmatch(r"[0-9]{1,2},", parts[1]) and re.fullmatch(r"[0-9]{4}", parts[2]):
        name = parts[0].lower()
        if name in MONTHS:
            out.append((0, mk(parts[2], MONTHS[name], parts[1][:-1])))
        if name in ABBR:
            out.append((1, mk(parts[2], ABBR[name], parts[1][:-1])))
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        out.append((2, mk(t[:4], t[5:7], t[8:10])))
    if len(parts) == 2 and re.fullmatch(r"[0-9]{4}", parts[1]):
        name = parts[0].lower()
        if name in MONTHS:
            out.append((3, mk(parts[1], MONTHS[name], 1)))
        if name in ABBR:
            out.append((4, mk(parts[1], ABBR[name], 1)))
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}", t):
        out.append((5, mk(t[:4], t[5:7], 1)))
    if re.fullmatch(r"[0-9]{4}", t):
        out.append((6, mk(t, 1, 1)))
    return sorted(out, key=lambda x: x[0])


PRECISION = ["day", "day", "day", "month", "month", "month", "year"]


def parse_date(raw):
    c = date_candidates(raw)
    if not c or c[0][1] is None:
        return None, None
    return c[0][1], PRECISION[c[0][0]]


def parse_lm(raw):
    if raw is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", raw):
        return None
    try:
        return dt.datetime.fromisoformat(raw)
    except ValueError:
        return None


def editions(folder):
    st = store(folder)
    m = merged(folder)
    out = []
    for isbn, seq in first_seq(folder).items():
        if isbn in st:
            payload = st[isbn]
        elif isbn in m:
            payload = m[isbn]
        else:
            continue
        f = flatten(payload)
        if not informative(f):
            continue
        d, prec = parse_date(f["publish_date_raw"])
        out.append(dict(f, isbn=isbn, seq=seq, publish_date=d, publish_precision=prec, last_modified=parse_lm(f["last_modified_raw"])))
    return out


# --- text ------------------------------------------------------------------


def clean_publisher(name):
    s = name.lower()
    runs = []  # (start, end) of maximal word-character runs
    i = 0
    while i < len(s):
        if is_word_char(s[i]):
            j = i
            while j < len(s) and is_word_char(s[j]):
                j += 1
            runs.append((i, j))
            i = j
        else:
            i += 1
    drop = set()
    for a, b in runs:
        w = s[a:b]
        if w in DOTTED and b + 1 < len(s) and s[b] == "." and is_word_char(s[b + 1]):
            drop.update(range(a, b + 1))
        elif w in STOP_WORDS:
            drop.update(range(a, b))
    kept = "".join(c for k, c in enumerate(s) if k not in drop)
    return " ".join(kept.split())


def words(e):
    text = (e["description"] + " " + e["first_sentence"]).lower().replace("-", " ")
    return "".join(c for c in text if is_word_char(c) or c.isspace()).split()


def title_form(t):
    return " ".join(t.split()).lower()


def median(values):
    return float(statistics.median(values)) if values else None


def top(counter, key=lambda k: k):
    """(key, n) with the greatest n, ties to the smallest key; (None, 0) when empty."""
    if not counter:
        return None, 0
    k = min(counter, key=lambda x: (-counter[x], key(x)))
    return k, counter[k]


def date_order(e, date="publish_date"):
    return (e[date] is None, e[date] or dt.date.min, e["seq"])


# --- questions -------------------------------------------------------------


def works_by_author(editions):
    """Editions with their work, found by merging groups that share a title and an author."""
    works = []
    for e in editions:
        names = {(e["title"], a) for a in e["authors"]}
        if names:
            met = [w for w in works if w[0] & names]
            works = [w for w in works if not w[0] & names]
            works.append((names.union(*[w[0] for w in met]), [e, *[x for w in met for x in w[1]]]))
    per_title = Counter(w[1][0]["title"] for w in works)
    return [(e["isbn"], e["title"], min(x["isbn"] for x in es), len(es), per_title[e["title"]]) for _, es in works for e in es]


def answers(folder):
    """Every job's rows, as lists of tuples in the job's column order."""
    E = editions(folder)
    titled = [e for e in E if e["title"] is not None]
    out = {}
    out["distinct_titles"] = [(len({e["title"] for e in titled}),)]
    tc = Counter(e["title"] for e in titled)
    out["title_isbn_counts"] = list(tc.items())
    out["top_title_by_isbns"] = [top(tc)]
    out["count_missing_goodreads"] = [(sum(1 for e in E if not e["goodreads_ids"]),)]
    out["count_multi_author"] = [(sum(1 for e in E if len(e["authors"]) > 1),)]
    by_title = defaultdict(list)
    for e in titled:
        by_title[e["title"]].append(e)
    out["titles_missing_goodreads"] = [(sum(1 for es in by_title.values() if all(not e["goodreads_ids"] for e in es)),)]
    out["titles_multi_author"] = [(sum(1 for es in by_title.values() if any(len(e["authors"]) > 1 for e in es)),)]
    pc = Counter(clean_publisher(p) for e in E for p in e["publishers"])
    out["publisher_counts"] = list(pc.items())
    out["clean_publisher_names"] = [(p, clean_publisher(p)) for p in {p for e in E for p in e["publishers"]}]
    pages = [e["number_of_pages"] for e in E if e["number_of_pages"] is not None]
    out["median_pages"] = [(median(pages),)]
    month_n = Counter(e["publish_date"].month for e in E if e["publish_date"] and e["publish_precision"] in ("day", "month"))
    m, n = top(month_n)
    out["top_publish_month"] = [(calendar.month_name[m] if m else None, n)]
    out["monthly_edition_counts"] = [(k, calendar.month_name[k], v) for k, v in month_n.items()]
    dated = [e for e in E if e["publish_date"] is not None]
    if dated:
        best = min(dated, key=lambda e: (-e["publish_date"].toordinal(), e["seq"]))
        out["latest_edition"] = [(best["title"], best["publish_date"])]
    else:
        out["latest_edition"] = [(None, None)]
    yc = Counter(e["last_modified"].year for e in E if e["last_modified"])
    out["update_year_counts"] = list(yc.items())
    out["top_update_year"] = [top(yc)]
    lms = [e["last_modified"] for e in E if e["last_modified"]]
    out["latest_update_year"] = [(max(lms).year if lms else None,)]

    # authors
    author_eds = defaultdict(list)
    for e in E:
        for a in set(e["authors"]):
            author_eds[a].append(e)
    atc = {a: len({e["title"] for e in es if e["title"] is not None}) for a, es in author_eds.items()}
    out["author_title_counts"] = [(a, atc[a], len(es)) for a, es in author_eds.items()]
    top_author = min(atc, key=lambda a: (-atc[a], a)) if atc else None
    if top_author is None:
        out["second_edition_of_top_author"] = [(None, None)]
        out["second_title_of_top_author"] = [(None, None)]
        out["editions_of_top_author"] = []
    else:
        es = sorted(author_eds[top_author], key=date_order)
        out["second_edition_of_top_author"] = [(top_author, es[1]["title"] if len(es) > 1 else None)]
        dates_of = defaultdict(list)
        for e in es:
            if e["title"] is not None:
                dates_of[e["title"]].extend([e["publish_date"]] if e["publish_date"] else [])
        firsts = {t: (min(ds) if ds else None) for t, ds in dates_of.items()}
        ts = sorted(firsts, key=lambda t: (firsts[t] is None, firsts[t] or dt.date.min, t))
        out["second_title_of_top_author"] = [(top_author, ts[1] if len(ts) > 1 else None)]
        out["editions_of_top_author"] = [(i + 1, e["isbn"], e["title"], e["publish_date"]) for i, e in enumerate(es)]
    out["author_second_editions"] = []
    for a, es in author_eds.items():
        es = sorted(es, key=date_order)
        if len(es) >= 2:
            out["author_second_editions"].append((a, es[1]["isbn"], es[1]["title"], es[1]["publish_date"]))

    pairs = Counter((p, a) for e in E for p in e["publishers"] for a in e["authors"])
    out["publisher_author_pair_counts"] = [(p, a, n) for (p, a), n in pairs.items()]
    k, n = top(pairs)
    out["top_publisher_author_pair"] = [(k[0], k[1], n) if k else (None, None, 0)]
    pair_titles = defaultdict(set)
    for e in titled:
        for p in e["publishers"]:
            for a in e["authors"]:
                pair_titles[(p, a)].add(e["title"])
    k, n = top(Counter({k: len(v) for k, v in pair_titles.items()}))
    out["top_pair_by_titles"] = [(k[0], k[1], n) if k else (None, None, 0)]

    # words
    ew = [(e, words(e)) for e in E]
    counts = []
    for e, ws in ew:
        for w, c in Counter(ws).items():
            counts.append((e["isbn"], w, c))
    out["edition_word_counts"] = counts
    length = max((len(w) for _, ws in ew for w in ws), default=0)
    longest = sorted({w for _, ws in ew for w in ws if len(w) == length}) if length else []
    holders = [e for e, ws in ew if any(len(w) == length for w in ws)] if length else []
    ttl = sorted(e["title"] for e in holders if e["title"] is not None)
    out["longest_words"] = [(length, longest, ttl[0] if ttl else None)]
    out["longest_word_matches"] = list(
        {(w, e["title"], length) for e, ws in ew if e["title"] is not None for w in ws if length and len(w) == length}
    )

    # books
    out["books_by_title"] = []
    for t, es in by_title.items():
        ds = [e["publish_date"] for e in es if e["publish_date"]]
        out["books_by_title"].append(
            (t, len(es), min(ds) if ds else None, max(ds) if ds else None, sorted({a for e in es for a in e["authors"]}), any(e["goodreads_ids"] for e in es))
        )
    firsts = {t: min(e["publish_date"] for e in es if e["publish_date"]) for t, es in by_title.items() if any(e["publish_date"] for e in es)}
    if firsts:
        t = min(firsts, key=lambda t: (-firsts[t].toordinal(), t))
        out["latest_title"] = [(t, firsts[t])]
    else:
        out["latest_title"] = [(None, None)]
    meds = [median([e["number_of_pages"] for e in es if e["number_of_pages"] is not None]) for es in by_title.values()]
    out["median_pages_by_title"] = [(median([m for m in meds if m is not None]),)]
    mfirst = Counter()
    for es in by_title.values():
        ds = [e["publish_date"] for e in es if e["publish_date"] and e["publish_precision"] in ("day", "month")]
        if ds:
            mfirst[min(ds).month] += 1
    m, n = top(mfirst)
    out["top_publish_month_by_title"] = [(calendar.month_name[m] if m else None, n)]
    pt = defaultdict(set)
    for e in titled:
        for p in e["publishers"]:
            pt[clean_publisher(p)].add(e["title"])
    out["publisher_title_counts"] = [(p, len(ts)) for p, ts in pt.items()]
    variants = defaultdict(set)
    nis = Counter()
    for e in titled:
        variants[title_form(e["title"])].add(e["title"])
        nis[title_form(e["title"])] += 1
    out["title_variants"] = [(f, len(ts), sorted(ts), nis[f]) for f, ts in variants.items() if len(ts) >= 2]
    raws = {p for e in E for p in e["publishers"]}
    pv = defaultdict(list)
    for r in raws:
        pv[clean_publisher(r)].append(r)
    out["publisher_name_variants"] = [(c, len(rs), sorted(rs)) for c, rs in pv.items()]
    prof = defaultdict(lambda: [0, {}])
    for e in E:
        for p in e["publishers"]:
            c = clean_publisher(p)
            prof[c][0] += 1
            prof[c][1][e["isbn"]] = e
    out["publisher_profile"] = []
    for c, (n_entries, eds) in prof.items():
        es = list(eds.values())
        ds = [e["publish_date"] for e in es if e["publish_date"]]
        out["publisher_profile"].append(
            (c, n_entries, len(es), len({e["title"] for e in es if e["title"] is not None}),
             median([e["number_of_pages"] for e in es if e["number_of_pages"] is not None]), min(ds) if ds else None, max(ds) if ds else None)
        )
    out["author_profile"] = []
    for a, es in author_eds.items():
        ds = [e["publish_date"] for e in es if e["publish_date"]]
        out["author_profile"].append(
            (a, len(es), atc[a], len({p for e in es for p in e["publishers"]}), min(ds) if ds else None, max(ds) if ds else None)
        )
    yearly = defaultdict(list)
    for e in dated:
        yearly[e["publish_date"].year].append(e)
    out["yearly_publication_counts"] = [(y, len(es), len({e["title"] for e in es if e["title"] is not None})) for y, es in yearly.items()]
    n = len(E)
    def setp(f, e):
        v = e[f]
        if isinstance(v, str):
            return v != ""
        if isinstance(v, list):
            return len(v) > 0
        return v is not None
    out["field_coverage"] = [(f, sum(1 for e in E if setp(f, e)), n) for f in
                             ("title", "authors", "publishers", "publish_date", "number_of_pages", "goodreads_ids", "last_modified", "description", "first_sentence")]

    # first-format dates
    with_raw = sorted((e for e in E if e["publish_date_raw"] is not None and e["publish_date_raw"].strip()), key=lambda e: e["seq"])
    idx = None
    if with_raw:
        idx = next((i for i, d in date_candidates(with_raw[0]["publish_date_raw"]) if d and i not in (3, 4)), None)
    ff, precisions = [], []
    for e in E:
        d, precision = e["publish_date"], e["publish_precision"]
        if idx is not None:
            d = dict(date_candidates(e["publish_date_raw"])).get(idx)
            precision = PRECISION[idx] if d else None
        ff.append((e, d))
        precisions.append(precision)
    out["parse_dates_first_format"] = [(e["isbn"], d, p) for (e, d), p in zip(ff, precisions)]
    fd = [(e, d) for e, d in ff if d]
    if fd:
        e, d = min(fd, key=lambda x: (-x[1].toordinal(), x[0]["seq"]))
        out["latest_edition_first_format"] = [(e["title"], d)]
    else:
        out["latest_edition_first_format"] = [(None, None)]
    m, n = top(Counter(d.month for _, d in fd))
    out["top_publish_month_first_format"] = [(calendar.month_name[m] if m else None, n)]

    out["split_titles_by_author"] = works_by_author(titled)
    series = defaultdict(list)
    for e in titled:
        m = re.search(r"\(([^()]+), #([0-9]{1,3})\)\Z", title_form(e["title"]))
        if m and m[1].strip() and int(m[2]):
            series[m[1].strip()].append(int(m[2]))
    out["series_gaps"] = [(k, sorted(set(v)), [i for i in range(1, max(v)) if i not in v], len(v)) for k, v in series.items()]

    out["build_editions"] = [
        (e["isbn"], e["seq"], e["title"], e["authors"], e["publishers"], e["publish_date"], e["publish_precision"],
         e["number_of_pages"], e["goodreads_ids"], e["last_modified"], e["description"], e["first_sentence"])
        for e in E
    ]
    return out


def source_answers(folder):
    """Rows of the jobs over list keys, responses, the store and cache files."""
    out = {}
    K = keys(folder)
    st = store(folder)
    m = merged(folder)
    fs = first_seq(folder)
    out["ingest_isbn_lists"] = [(s, k) for s, k, _ in K]
    n_lines = Counter(k for _, k, _ in K)

    out["validate_isbn_keys"] = [(k, n, isbn_form(k)) for k, n in n_lines.items()]
    raws = defaultdict(set)
    seqs = defaultdict(list)
    for s, k, line in K:
        raws[k].add(line)
        seqs[k].append(s)
    out["duplicate_keys_report"] = [(k, len(v), min(v), max(v), len(raws[k])) for k, v in seqs.items() if len(v) >= 2]
    out["find_uncached_keys"] = [(k, s) for k, s in fs.items() if k not in st]
    out["resolve_from_store"] = [(s, k, k in st, st.get(k)) for s, k, _ in K]
    out["dedup_editions"] = [(k, s, k in st, st.get(k)) for k, s in fs.items()]
    out["merge_details"] = list(m.items())
    out["unwrap_lookups"] = [(k, rid, p) for k, (rid, p) in unwrap(folder).items()]
    added = new_entries(folder)
    out["update_store"] = list(st.items()) + list(added.items())
    out["export_cache_files"] = [(k, p) for k, p in out["update_store"] if p is None or loads_object(p) is not None]
    out["store_snapshot_diff"] = snapshot_diff(folder, dt.datetime(2025, 1, 1))
    out["resolve_equivalent_isbns"] = equivalents(folder)
    out["recover_failed_lookups"] = recovered(folder)
    out["failed_lookup_waits"] = failure_waits(folder)
    out["lookup_history"] = history(folder)
    out["compact_response_logs"] = compact_logs(folder)
    lookups = read(folder, "lookup_responses")
    details = read(folder, "detail_responses")
    looked = {r["isbn"] for r in lookups}
    dkeys = {r["record_key"] for r in details}
    un = unwrap(folder)
    work = []
    for k in fs:
        if k in st or k in m:
            continue
        if k not in looked:
            work.append((k, "lookup", None))
            continue
        p = json.loads(un[k][1]) if un.get(k) and un[k][1] else None
        if p is not None and "key" in p:
            kk = p["key"] if isinstance(p["key"], str) else (None if p["key"] is None else json.dumps(p["key"]))
            if kk not in dkeys:
                work.append((k, "detail", kk))
    out["fetch_worklist"] = work
    status = []
    for k in fs:
        if k in st:
            s = "cached"
        elif k in m:
            s = "resolved" if m[k] is not None else "miss"
        else:
            s = "pending"
        status.append((k, s, n_lines[k]))
    out["resolution_status"] = status
    out["stale_cache_entries"] = [
        (k, st[k] is None, m[k] is None) for k in st if k in m and canon(st[k]) != canon(m[k])
    ]

    def attempts(rows, key):
        uniq = {r["response_id"]: r for r in rows}
        by = defaultdict(list)
        for r in uniq.values():
            by[r[key]].append(r)
        res = []
        for k, rs in by.items():
            d = max(rs, key=lambda r: (r["fetched_at"], r["response_id"]))
            res.append((k, len(rs), sum(1 for r in rs if not r["ok"]), min(r["fetched_at"] for r in rs), max(r["fetched_at"] for r in rs), d["ok"]))
        return res

    out["lookup_attempts_per_key"] = attempts(lookups, "isbn")
    out["detail_attempts_per_key"] = attempts(details, "record_key")
    uniq = {r["response_id"]: r for r in lookups}
    out["dedup_lookup_responses"] = [
        (r["response_id"], r["isbn"], r["fetched_at"], r["http_status"], r["ok"], r["body"]) for r in uniq.values()
    ]
    q = []
    for r in uniq.values():
        if not r["ok"]:
            continue
        kind, _ = entry_of(r["body"], r["isbn"])
        if kind != "usable":
            q.append((r["response_id"], r["isbn"], kind))
    out["quarantine_bad_responses"] = q
    mentioned = set()
    for r in lookups:
        obj = loads_object(r["body"])
        e = obj.get("ISBN:" + r["isbn"]) if obj else None
        if isinstance(e, dict) and isinstance(e.get("key"), str):
            mentioned.add(e["key"])
    for p in st.values():
        obj = loads_object(p)
        if obj and isinstance(obj.get("key"), str):
            mentioned.add(obj["key"])
    dn = defaultdict(set)
    for r in details:
        dn[r["record_key"]].add(r["response_id"])
    out["orphan_detail_responses"] = [(k, len(v)) for k, v in dn.items() if k not in mentioned]

    flat = [(r["isbn"], flatten(r["payload"])) for r in read(folder, "book_cache")]
    cols = ("title", "authors", "publishers", "publish_date_raw", "number_of_pages", "goodreads_ids", "last_modified_raw", "description", "first_sentence")
    out["flatten_payloads"] = [(k, *[f[c] for c in cols]) for k, f in flat]
    out["drop_empty_records"] = [(k, *[f[c] for c in cols]) for k, f in flat if informative(f)]
    out["parse_publish_dates"] = [(k, *parse_date(f["publish_date_raw"]), parse_lm(f["last_modified_raw"])) for k, f in flat]
    problems = []
    for k, p in st.items():
        if p is None:
            continue
        obj = loads_object(p)
        if obj is None:
            problems.append((k, "not_object"))
            continue
        checks = {
            "authors_not_array": "authors" in obj and not isinstance(obj["authors"], list),
            "publishers_not_array": "publishers" in obj and not isinstance(obj["publishers"], list),
            "excerpts_not_array": "excerpts" in obj and not isinstance(obj["excerpts"], list),
            "identifiers_not_object": "identifiers" in obj and not isinstance(obj["identifiers"], dict),
            "last_modified_not_object": "last_modified" in obj and not isinstance(obj["last_modified"], dict),
            "description_bad_type": "description" in obj and not isinstance(obj["description"], (str, dict)),
            "pages_not_integer": "number_of_pages" in obj
            and not (obj["number_of_pages"] is None or (isinstance(obj["number_of_pages"], int) and not isinstance(obj["number_of_pages"], bool))),
        }
        problems.extend((k, name) for name, bad in checks.items() if bad)
    out["validate_payloads"] = problems

    # cache files
    files = read(folder, "cache_files")
    good, rejected = [], []
    for f in files:
        obj = loads_object(f["content"])
        if obj is None:
            rejected.append((f["file_id"], f["file_name"]))
        else:
            good.append((f["file_id"], obj))
    out["reject_cache_files"] = rejected
    imported = {}
    for fid, obj in sorted(good, key=lambda x: x[0]):
        for k, v in obj.items():
            imported[k] = (None if v is None else json.dumps(v), fid)
    out["import_cache_files"] = [(k, p, fid) for k, (p, fid) in imported.items()]
    out["merge_imported_cache"] = list(st.items()) + [(k, p) for k, (p, _f) in imported.items() if k not in st]
    sources = defaultdict(list)
    for k, p in st.items():
        sources[k].append((True, canon(p)))
    for _fid, obj in good:
        for k, v in obj.items():
            sources[k].append((False, canon(None if v is None else json.dumps(v))))
    out["cache_conflicts"] = [
        (k, len(v), any(s for s, _ in v), len({c for _, c in v})) for k, v in sources.items() if len(v) >= 2
    ]
    hourly = Counter()
    for r in uniq.values():
        hourly[(r["fetched_at"].replace(minute=0, second=0, microsecond=0), r["ok"])] += 1
    out["stream_lookup_outcomes_hourly"] = [(h, ok, n) for (h, ok), n in hourly.items()]
    return out
