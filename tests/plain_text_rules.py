"""Plain-Python statements of the text rules, written independently of the Spark code.

They walk the text character by character instead of using the regular
expressions of the library, so agreement between the two is a real check.
"""

SPLIT_CHARS = set(",;:?!()[]{}&%$#@")
CLITICS = ["n't", "'s", "'m", "'d", "'re", "'ve", "'ll"]
PUNCT = set('!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~')
MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"),
         ("shes", "sh"), ("men", "man"), ("ies", "y")]


def _word_tokens(piece):
    out = []
    if piece.endswith(".") and len(piece) > 1:
        body = piece[:-1]
        single_letter = len(body) == 1 and body.isalpha()
        if "." not in body and not single_letter:
            out_tail = ["."]
            piece = body
        else:
            out_tail = []
    else:
        out_tail = []
    for c in CLITICS:
        if piece.endswith(c) and len(piece) > len(c):
            out += [piece[: -len(c)], c]
            break
    else:
        out.append(piece)
    return out + out_tail


def tokenize(text):
    if text is None:
        return []
    tokens = []
    for chunk in text.lower().split():
        buf = ""
        pieces = []
        i = 0
        while i < len(chunk):
            ch = chunk[i]
            if ch == '"':
                pieces.append(("w", buf))
                buf = ""
                opening = i == 0 or chunk[i - 1] in "([{"
                pieces.append(("t", "``" if opening else "''"))
                i += 1
            elif ch in SPLIT_CHARS:
                pieces.append(("w", buf))
                buf = ""
                pieces.append(("t", ch))
                i += 1
            elif ch in ".-" and i + 1 < len(chunk) and chunk[i + 1] == ch:
                j = i
                while j < len(chunk) and chunk[j] == ch:
                    j += 1
                pieces.append(("w", buf))
                buf = ""
                pieces.append(("t", chunk[i:j]))
                i = j
            else:
                buf += ch
                i += 1
        pieces.append(("w", buf))
        for kind, p in pieces:
            if not p:
                continue
            tokens.extend([p] if kind == "t" else _word_tokens(p))
    return [t for t in tokens if t]


def drop_stopwords(tokens, stop):
    return [t for t in tokens if t not in stop and not (len(t) == 1 and t in PUNCT)]


def lemma(token, nouns, exceptions):
    valid = set(nouns) | {b for bs in exceptions.values() for b in bs}
    cands = [token] + list(exceptions.get(token, []))
    cands += [token[: len(token) - len(s)] + r for s, r in RULES if token.endswith(s)]
    good = sorted((len(c), c) for c in cands if c in valid)
    return good[0][1] if good else token


def clean_text(text, stop, nouns, exceptions):
    if text is None or text in MISSING:
        text = ""
    return " ".join(lemma(t, nouns, exceptions) for t in drop_stopwords(tokenize(text), stop))


def clean_authors(text):
    if text is None:
        text = ""
    out, i = [], 0
    while i < len(text):
        j = i + 1 if text[i] == "," else i
        while j < len(text) and text[j].isspace():
            j += 1
        if j < len(text) and text[j] == "-" and j + 1 < len(text) and text[j + 1] != ",":
            k = j + 1
            while k < len(text) and text[k] != ",":
                k += 1
            i = k
            continue
        out.append(text[i])
        i += 1
    t = "".join(out)
    res, i = [], 0
    while i < len(t):
        if t[i] == "." and i + 1 < len(t) and t[i + 1] == ".":
            while i < len(t) and t[i] == ".":
                i += 1
            continue
        res.append(t[i])
        i += 1
    return " ".join("".join(res).split())


def word_count(text):
    return len((text or "").split())
