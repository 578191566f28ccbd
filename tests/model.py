"""A plain-Python statement of what the core queries return, used as a
brute-force check of the Spark jobs on small tables.

It deliberately shares no code with the library: JSON is read with ``json``,
URLs with ``urllib.parse`` and diffs with string operations.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from urllib.parse import urlparse


def is_valid(raw):
    if raw is None:
        return None, "malformed"
    try:
        doc = json.loads(raw)
    except ValueError:
        return None, "malformed"
    if not isinstance(doc, dict):
        return None, "malformed"
    meta = doc.get("cveMetadata")
    if not isinstance(meta, dict) or not isinstance(meta.get("cveId"), str):
        return doc, "no_id"
    return doc, None


def commit_urls(doc):
    out = []

    def walk(v):
        if isinstance(v, dict):
            for k, x in v.items():
                if k == "url" and isinstance(x, str) and "commit" in x:
                    out.append(x)
                walk(x)
        elif isinstance(v, list):
            for x in v:
                walk(x)

    walk(doc)
    return out


def record_rejects(files):
    rows = []
    for path, raw in files:
        if not path.endswith(".json"):
            continue
        _, reason = is_valid(raw)
        if reason:
            rows.append((path, reason))
    return rows


def iso(text):
    if not isinstance(text, str):
        return None
    t = text
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
            return dt.datetime.fromisoformat(t)
        v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _list(cna, key, field):
    arr = cna.get(key)
    if isinstance(arr, dict):
        arr = [arr]
    if not isinstance(arr, list) or not arr:
        return None
    return [_text(e.get(field)) if isinstance(e, dict) else None for e in arr]


def flatten(files):
    """cve rows keyed by cveId (greatest path wins)."""
    best = {}
    for path, raw in files:
        if not path.endswith(".json"):
            continue
        doc, reason = is_valid(raw)
        if reason or not commit_urls(doc):
            continue
        cid = doc["cveMetadata"]["cveId"]
        if cid in best and best[cid][0] > path:
            continue
        best[cid] = (path, doc)
    out = {}
    for cid, (path, doc) in best.items():
        meta = doc["cveMetadata"]
        cna = ((doc.get("containers") or {}).get("cna")) or {}
        pts = cna.get("problemTypes")
        if isinstance(pts, dict):
            pts = [pts]
        if isinstance(pts, list) and pts:
            ids = []
            for p in pts:
                for d in (p.get("descriptions") or []) if isinstance(p, dict) else []:
                    if isinstance(d, dict) and d.get("cweId") is not None:
                        ids.append(_text(d["cweId"]))
            problem = ids or ["unknown"]
        else:
            problem = None
        imp = cna.get("impacts")
        if isinstance(imp, dict):
            imp = [imp]
        if isinstance(imp, list) and imp:
            impacts = [_text(e["capecId"]) for e in imp if isinstance(e, dict) and e.get("capecId") is not None]
        else:
            impacts = None
        out[cid] = dict(
            cveId=cid,
            state=_text(meta.get("state")),
            assignerShortName=_text(meta.get("assignerShortName")),
            datePublished=iso(meta.get("datePublished")),
            dateUpdated=iso(meta.get("dateUpdated")),
            meta_title=_text(cna.get("title")),
            meta_state=_text(cna.get("STATE")),
            descriptions=_list(cna, "descriptions", "value"),
            references=_list(cna, "references", "url"),
            problemTypes=problem,
            impacts=impacts,
        )
    return out


def split_url(url):
    if url is None:
        return None, None, None
    u = urlparse(url)
    parts = u.path.split("/")
    for host, label in (("github.com", "GitHub"), ("gitlab.com", "GitLab"), ("bitbucket.org", "Bitbucket")):
        if host in u.netloc:
            if len(parts) < 3:
                return label, None, None
            repo = f"{u.scheme}://{u.netloc}/{parts[1]}/{parts[2]}"
            h = None
            if label == "GitHub" and len(parts) > 4 and parts[3] == "commit":
                h = parts[4]
            elif label == "GitLab" and len(parts) > 5:
                h = parts[5]
            elif label == "Bitbucket" and len(parts) > 4 and parts[3] == "commits":
                h = parts[4]
            return label, repo, h
    return None, None, None


def commit_links(cve, strict=False):
    rows = []
    for cid, rec in cve.items():
        seen = set()
        for pos, url in enumerate(rec["references"] or []):
            vcs, repo, h = split_url(url)
            if h is None or h in seen:
                continue
            if strict and not re.fullmatch(r"[0-9a-fA-F]{7,64}", h):
                continue
            seen.add(h)
            rows.append((cid, pos, url, vcs, repo, h))
    return rows


HUNK = re.compile(r"^@@ -(\d+)(?:,(\d+))? \+(\d+)(?:,(\d+))? @@(.*)$", re.S)


def _lines(text):
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def parse_diff(url, diff):
    """(reason, files) where files = [(file_pos, header_lines, [hunk_lines...])]."""
    if diff is None or diff == "":
        return "missing", []
    ls = _lines(diff)
    if not any(line.startswith("diff --git ") for line in ls):
        return "not_a_diff", []
    files, cur = [], None
    for line in ls:
        if line.startswith("diff --git "):
            cur = [line]
            files.append(cur)
        elif cur is not None:
            cur.append(line)
    parsed = []
    bad = False
    for pos, sec in enumerate(files):
        header, hunks = [], []
        for line in sec:
            if re.match(r"@@ -\d+(?:,\d+)? \+\d+(?:,\d+)? @@", line):
                hunks.append([line])
            elif hunks:
                hunks[-1].append(line)
            else:
                header.append(line)
        for h in hunks:
            info = hunk_info(h)
            if info["before_n"] != info["source_length"] or info["after_n"] != info["target_length"]:
                bad = True
        parsed.append((pos, header, hunks))
    return ("malformed" if bad else None), parsed


def hunk_info(h):
    m = HUNK.match(h[0])
    a, b, c, d, rest = m.groups()
    body = h[1:]
    def blank(x):
        return x in ("\n", "\r\n")

    def ctx(x):
        return x.startswith(" ") or blank(x)

    def txt(x):
        return x if blank(x) else x[1:]

    before = [x for x in body if ctx(x) or x.startswith("-")]
    after = [x for x in body if ctx(x) or x.startswith("+")]
    rest = rest[1:] if rest.startswith(" ") else rest
    rest = rest[:-1] if rest.endswith("\n") else rest
    return dict(
        source_start=int(a),
        source_length=int(b) if b is not None else 1,
        target_start=int(c),
        target_length=int(d) if d is not None else 1,
        section_header=rest,
        hunk="".join(h),
        hunk_length=len(body),
        added_lines=[x[1:] for x in body if x.startswith("+")],
        removed_lines=[x[1:] for x in body if x.startswith("-")],
        code_before="".join(txt(x) for x in before),
        code_after="".join(txt(x) for x in after),
        before_n=len(before),
        after_n=len(after),
    )


def file_info(header):
    def first(prefix):
        for line in header:
            if line.startswith(prefix):
                return line[len(prefix):].rstrip("\n") if line.endswith("\n") else line[len(prefix):]
        return None

    git = header[0][len("diff --git "):]
    git = git[:-1] if git.endswith("\n") else git
    n = len(git)
    if n % 2 == 1:
        hs, ht = git[: (n - 1) // 2], git[(n + 1) // 2:]
    else:
        i = git.find(" b/")
        hs, ht = git[:i], git[i + 1:]
    rf, rt = first("rename from "), first("rename to ")
    src = first("--- ")
    if src is None:
        src = "a/" + rf if rf is not None else hs
    tgt = first("+++ ")
    if tgt is None:
        tgt = "b/" + rt if rt is not None else ht
    renames = rf is not None or rt is not None
    if src == "/dev/null" or renames:
        f = tgt[2:] if tgt.startswith("b/") else tgt
    else:
        f = src[2:] if src.startswith("a/") else src
    binary = any(x.startswith("Binary files ") or x.startswith("GIT binary patch") for x in header)
    return src, tgt, f, binary


def language(path, lang_map, overrides=None):
    ext = path.rsplit(".", 1)[-1].lower() if "." in path else path.lower()
    if overrides and ext in {k.lower(): v for k, v in overrides.items()}:
        return {k.lower(): v for k, v in overrides.items()}[ext]
    return lang_map.get(ext, "Unknown")


def subject(patch):
    if patch is None:
        return "unknown"
    for line in patch.split("\n"):
        if line.startswith("Subject: ") and len(line) > len("Subject: "):
            return line[len("Subject: "):]
    return "unknown"


def patch_tables(links, diffs, lang_map):
    """(files, hunks, rejects) for the distinct linked URLs that landed."""
    landed = {}
    for url, diff, patch in diffs:
        landed[url] = (diff, patch)
    urls = sorted({r[2] for r in links})
    files, hunks, rejects = [], [], []
    for url in urls:
        if url not in landed:
            continue
        diff, patch = landed[url]
        reason, parsed = parse_diff(url, diff)
        if reason:
            rejects.append((url, reason))
            continue
        msg = subject(patch)
        for pos, header, hs in parsed:
            fid = hashlib.sha256(f"{url}#{pos}".encode()).hexdigest()[:16]
            src, tgt, f, binary = file_info(header)
            lang = language(f, lang_map)
            files.append((url, pos, fid, src, tgt, f, binary, lang, msg))
            for hp, h in enumerate(hs):
                i = hunk_info(h)
                hunks.append(
                    (fid, hp, f, lang, i["source_start"], i["source_length"], i["target_start"], i["target_length"],
                     i["section_header"], i["hunk"], i["hunk_length"], tuple(i["added_lines"]),
                     tuple(i["removed_lines"]), i["code_before"], i["code_after"])
                )
    return files, hunks, rejects


CORE_CNA = {"title", "STATE", "descriptions", "references", "problemTypes", "impacts", "metrics"}


def winners(files):
    """cveId -> parsed document of the greatest valid commit-bearing path."""
    best = {}
    for path, raw in files:
        if not path.endswith(".json"):
            continue
        doc, reason = is_valid(raw)
        if reason or not commit_urls(doc):
            continue
        cid = doc["cveMetadata"]["cveId"]
        if cid not in best or best[cid][0] < path:
            best[cid] = (path, doc)
    return {c: d for c, (_, d) in best.items()}


def record_extras(files):
    rows = []
    for cid, doc in winners(files).items():
        cna = (doc.get("containers") or {}).get("cna") or {}
        for k, v in cna.items():
            if k not in CORE_CNA and "x_legacy" not in k:
                rows.append((cid, k, v))
    return rows


def _metric_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v)


def record_metrics(files):
    rows = []
    for cid, doc in winners(files).items():
        cna = (doc.get("containers") or {}).get("cna") or {}
        for pos, entry in enumerate(cna.get("metrics") or []):
            for k, v in entry.items():
                if isinstance(v, dict):
                    rows += [(cid, pos, f"{k}_{f}", _metric_text(x)) for f, x in v.items()]
                else:
                    rows.append((cid, pos, k, _metric_text(v)))
    return rows


def records_per_assigner(files):
    counts = {}
    for path, raw in files:
        if not path.endswith(".json"):
            continue
        doc, reason = is_valid(raw)
        if reason:
            continue
        a = doc["cveMetadata"].get("assignerShortName")
        a = a if isinstance(a, str) else None
        c = counts.setdefault(a, [0, 0])
        c[0] += 1
        c[1] += 1 if commit_urls(doc) else 0
    return {a: (n, k, 100.0 * k / n) for a, (n, k) in counts.items()}
