"""Plain-Python versions of what the corpus operators return, for comparison."""

import hashlib
import re

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t",
    "word",
    "a b c a b c a b c",
    "Ünï cödé \U0001f600 text, twice. Ünï cödé \U0001f600 text, twice.",
    "tie tie tie tie\ntie tie tie tie\n\ntie tie tie tie",
    "x" * 70000,
    "one two three four five six seven eight nine ten\n" * 3000,
]

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def digest(spans, order):
    joined = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted((a, order.index(k), b, k) for k, a, b in spans))
    return hashlib.sha256(joined.encode()).hexdigest()


def licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    hits = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    at = [i for i, _ in hits]
    return (
        len(words),
        len(hits),
        min(at, default=None),
        max(at, default=None),
        ",".join(sorted({label for _, label in hits})),
    )


def secrets(text):
    text = text or ""
    name = r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    assign = [
        ("assign", *m.span())
        for m in re.finditer(name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        if len(m[1]) >= 8
    ]
    access = [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    digits = [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return len(assign), len(access), len(digits), digest(assign + access + digits, ["assign", "access", "hex"])


def quality(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def shingle_set(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def linked_components(texts, percent=85, size=4):
    """Component id and set size by id, from comparing every pair with a shingle in common."""
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    classes, parent = {}, {}
    for i in sorted(sets):
        parent[i] = classes.setdefault(frozenset(sets[i]), i) if sets[i] else i
    where = {}
    for members, i in classes.items():
        for s in members:
            where.setdefault(s, []).append(i)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for members, i in classes.items():
        common = {}
        for s in members:
            for j in where[s]:
                common[j] = common.get(j, 0) + 1
        for j, n in common.items():
            if j < i and 100 * n >= percent * (len(members) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text):
    text = text or ""
    number = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    email = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [("ip", *m.span()) for m in re.finditer(number, text) if all(int(x) <= 255 for x in m[0].split("."))]
    card = [
        ("card", *m.span())
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
        if 12 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)
    ]
    phone = [
        ("phone", *m.span())
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15
    ]
    spans = email + ip + card + phone
    return len(email), len(ip), len(card), len(phone), digest(spans, ["email", "ip", "card", "phone"])
