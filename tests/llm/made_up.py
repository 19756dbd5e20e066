"""Small made-up texts, odd ones among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _text string, _row int, size string, shard string"
VOWELS = ["ka", "lo", "mi", "re", "tu", "sen", "dor", "vi"]


def prose(seed: int, words: int, per_line: int = 12) -> str:
    random_ = random.Random(seed)
    out = ["".join(random_.choices(VOWELS, k=random_.randint(1, 3))) for _ in range(words)]
    return "\n".join(" ".join(out[i:i + per_line]) for i in range(0, words, per_line))


def texts() -> dict[int, str | None]:
    passage = prose(999, 70)
    rows = {i: prose(i, 40 + 7 * i) for i in range(40)}
    rows |= {100: None, 101: "", 102: " \t\n\x0b ", 103: "one", 104: "two words", 105: prose(3, 61), 106: prose(3, 61), 107: prose(77, 9000)}
    rows |= {110: prose(5, 75).upper(), 111: prose(50, 30) + "\n" + passage, 112: passage + "\n" + prose(51, 30), 113: prose(52, 24) + "\n" + passage + "\n" + prose(53, 24)}
    rows |= {120: "a b c d e " * 30, 121: "É ñ 漢字\u00a0x \x1c y\u2028z 😀 " + prose(9, 30), 122: prose(8, 50) + "\nReleased under the MIT License."}
    return rows
