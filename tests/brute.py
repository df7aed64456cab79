"""A plain-Python reading of the PGN rules, written independently of the Spark
plans, for tests that have no SQL to compare with.  It walks the text
character by character and is only meant for small test tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

TAG = re.compile(r'^\[(\w+)\s+"(.*)"\]\s*$')
RESULTS = {"1-0", "0-1", "1/2-1/2", "*"}


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def blank(line: str) -> bool:
    return line.strip(" \t\r\n\x0b\x0c") == "" and not re.search(r"\S", line)


def files(rows):
    """rows: (file_name, line_no, corpus_id, line) -> {file: (corpus, [(no, line)])}."""
    out = defaultdict(dict)
    corpus = {}
    for f, no, c, line in rows:
        out[f][no] = clean(line)
        corpus[f] = c
    return {f: (corpus[f], sorted(d.items())) for f, d in out.items()}


def texts_by_tags(rows):
    """Game texts: (corpus, file, game_no, first_line_no, lines)."""
    out = []
    for f, (c, lines) in files(rows).items():
        games, cur, prev_nb = [], None, None
        for no, line in lines:
            if line.startswith("[") and not (prev_nb is not None and prev_nb.startswith("[")):
                cur = []
                games.append(cur)
            if cur is not None:
                cur.append((no, line))
            if not blank(line):
                prev_nb = line
        for i, g in enumerate(games, 1):
            while g and blank(g[-1][1]):
                g.pop()
            while g and blank(g[0][1]):
                g.pop(0)
            out.append((c, f, i, g[0][0], [x[1] for x in g]))
    return out


def tags_of(lines):
    d = {}
    for line in lines:
        m = TAG.match(line)
        if m:
            d[m.group(1)] = m.group(2)
    return d


def movetext_lines(lines):
    i = 0
    while i < len(lines) and (lines[i].startswith("[") or blank(lines[i])):
        i += 1
    return lines[i:]


def main_line(lines):
    """(tokens, comments): main-line tokens in order; comments as ('{', text)."""
    text = "\n".join(movetext_lines(lines))
    out, i, depth, n = [], 0, 0, len(text)
    while i < n:
        ch = text[i]
        if ch == "{":
            end = text.find("}", i)
            end = n if end < 0 else end
            if depth == 0:
                out.append(("{", text[i + 1:end].replace("\n", " ")))
            i = end + 1
        elif ch == ";":
            end = text.find("\n", i)
            i = n if end < 0 else end
        elif ch == "(":
            depth += 1
            i += 1
        elif ch == ")":
            depth = max(0, depth - 1)
            i += 1
        elif ch.isspace():
            i += 1
        else:
            j = i
            while j < n and not text[j].isspace() and text[j] not in "{}();" and \
                    not (text[j] in "()"):
                j += 1
            if j == i:
                j = i + 1
            if depth == 0:
                out.append(("t", text[i:j]))
            i = j
    return out


def moves(lines):
    items = main_line(lines)
    result = []
    for k, (kind, tok) in enumerate(items):
        if kind != "t":
            continue
        t = re.sub(r"^([0-9]*\.*)0-0-0", r"\1O-O-O", tok)
        t = re.sub(r"^([0-9]*\.*)0-0", r"\1O-O", t)
        body = re.sub(r"^[0-9.]*", "", t)
        if t in RESULTS or not body or body[0] not in "abcdefghKQRBNO":
            continue
        san = re.split(r"[!?]", body, maxsplit=1)[0]
        comment = None
        for kind2, tok2 in items[k + 1:]:
            if kind2 == "{":
                comment = tok2
                break
            t2 = re.sub(r"^([0-9]*\.*)0-0", r"\1O-O", tok2)
            b2 = re.sub(r"^[0-9.]*", "", t2)
            if t2 not in RESULTS and b2 and b2[0] in "abcdefghKQRBNO":
                break
        result.append((san, comment))
    return result


def eval_cp(comment):
    if comment is None:
        return None
    m = re.search(r"\[%eval\s+#(-?)(\d+)\]", comment)
    if m:
        v = 100000 - int(m.group(2))
        return -v if m.group(1) == "-" else v
    m = re.search(r"\[%eval\s+(-?\d+(?:\.\d+)?)\]", comment)
    return int(math.floor(float(m.group(1)) * 100 + 0.5)) if m else None


def clock_ms(comment):
    if comment is None:
        return None
    m = re.search(r"\[%clk\s+([0-9:.]+)\]", comment)
    if not m:
        return None
    parts = m.group(1).rstrip(":").split(":")
    if not 1 <= len(parts) <= 3 or any(p == "" for p in parts):
        return None
    try:
        nums = [float(p) for p in parts]
    except ValueError:
        return None
    secs = 0.0
    for x in nums:
        secs = secs * 60 + x
    return int(math.floor(secs * 1000 + 0.5))


def parse_movetext(rows):
    out = []
    for c, f, g, first, lines in texts_by_tags(rows):
        if not tags_of(lines):
            continue
        for ply, (san, comment) in enumerate(moves(lines), 1):
            out.append((f, g, ply, "white" if ply % 2 else "black", san, comment,
                        eval_cp(comment), clock_ms(comment)))
    return out


def game_id(tags, text):
    site = tags.get("Site")
    if site is not None and "/" in site:
        seg = [s for s in site.split("/") if s]
        if seg:
            return seg[-1]
    if "GameId" in tags:
        return tags["GameId"]
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def java_trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def int_tag(v):
    if v is None:
        return None
    t = java_trim(v)
    if re.fullmatch(r"[+-]?[0-9]+", t):
        n = int(t)
        return n if -2**31 <= n < 2**31 else None
    return None


def java_split(s, sep_regex):
    parts = re.split(sep_regex, s)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


def speed_class(tc):
    parts = java_split(tc, r"\+")
    secs = None
    if len(parts) == 1:
        secs = int_tag_strict(parts[0])
    elif len(parts) == 2:
        b, i = int_tag_strict(parts[0]), int_tag_strict(parts[1])
        secs = b + 40 * i if b is not None and i is not None else None
    if secs is None:
        return "unknown"
    for bound, label in ((29, "ultrabullet"), (179, "bullet"), (479, "blitz"), (1499, "rapid")):
        if secs < bound:
            return label
    return "classical"


def int_tag_strict(v):
    if v is not None and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -2**31 <= n < 2**31 else None
    return None


def increment_ms(tc):
    parts = java_split(tc, r"\+")
    if len(parts) == 2 and int_tag_strict(parts[1]) is not None:
        return int_tag_strict(parts[1]) * 1000
    return 0


def year_month(d):
    if d is None:
        return "unknown"
    parts = java_split(d, r"[.\-/]")
    if len(parts) >= 2 and re.fullmatch(r"[0-9]{4}", parts[0]) and re.fullmatch(r"[0-9]*", parts[1]):
        return f"{parts[0]}-{parts[1]}"
    return "unknown"


def game_date(d):
    import datetime
    if d is None:
        return None
    m = re.fullmatch(r"([0-9]{4})[./-]([0-9]{1,2})[./-]([0-9]{1,2})", d)
    if not m:
        return None
    try:
        return datetime.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def band(w, b):
    if w is not None and b is not None:
        e = (w + b) // 2
    else:
        e = w if w is not None else b
    if e is None:
        return "unknown"
    for bound, label in ((1200, "<1200"), (1600, "1200-1599"), (2000, "1600-1999"),
                         (2400, "2000-2399")):
        if e < bound:
            return label
    return "2400+"


def java_hash(s):
    h = 0
    for unit in s.encode("utf-16-be").hex(" ", 2).split() if s else []:
        h = (h * 31 + int(unit, 16)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def ingest_games(rows, specs):
    """specs: {corpus: (band, speed, date_from, date_to, rate)} -> list of game rows."""
    out = []
    for c, f, g, first, lines in texts_by_tags(rows):
        tags = tags_of(lines)
        if not tags or c not in specs:
            continue
        tc = tags.get("TimeControl", "")
        w, b = int_tag(tags.get("WhiteElo")), int_tag(tags.get("BlackElo"))
        dtag = tags.get("UTCDate", tags.get("Date"))
        gid = game_id(tags, "\n".join(lines))
        row = (c, gid, tags.get("Result", "*"), tags.get("ECO", ""), tags.get("Opening", ""),
               w, b, speed_class(tc), tags.get("Termination", ""), len(moves(lines)),
               year_month(dtag), band(w, b), game_date(dtag), increment_ms(tc))
        s_band, s_speed, s_from, s_to, rate = specs[c]
        gd = row[12]
        ok = (not s_band or row[11] == s_band) and (not s_speed or row[7] == s_speed)
        if s_from:
            ok = ok and gd is not None and gd.isoformat() >= s_from
        if s_to:
            ok = ok and gd is not None and gd.isoformat() <= s_to
        if rate is not None and 0 < rate < 1:
            ok = ok and (java_hash(gid) % 100000) / 100000.0 < rate
        if ok:
            out.append(row)
    return out
