"""A small dataset of awkward rows. All names, chat lines and corrupted texts are made up for the tests."""

import random
from datetime import datetime

from tests.helpers import make_log_line

FILE_NAMES = [
    "foo-01.txt",
    "foo-02.txt",
    "foo-10.log",
    "foobar-01.txt",
    "Foo-01.TXT",
    "-leading.txt",
    "nohyphen.txt",
    "_under-01.txt",
    ".txt",
    "a b+c%41:[x]*?,=-01.txt",
    "007-01.txt.gz",
    "chän🎉-01.txt",
]
CHANNELS = [
    "foo",
    "foo",
    "foo",
    "foobar",
    "Foo",
    "twice",
    "solo",
    "nolist",
    "",
    "chän🎉",
    "null",
    "007",
    "＾＾",
]
USERS = ["bot"] * 12 + [
    "Bot",
    "",
    "a:b",
    "ニフ",
    "x" * 130,
    *(f"user{i}" for i in range(60)),
]
EMOTES = [
    "Pog",
    "Sad",
    "Hype",
    ":)",
    ";)",
    "o,o",
    '"_"',
    ":'(",
    ":-\\",
    "null",
    "007",
    "1e3",
    "🎉",
    "＾＾",
    "good",
]
WORDS = [
    "good",
    "GOOD!",
    "bad",
    "meh",
    "bad,good",
    "İbad",
    "Kind",
    "kind",
    "tab\tbad",
    "a\rb",
    "",
    "é",
    "é",
]

EDGE_CASE_LINES = [
    "",
    "\r",
    "\r\r",
    " ",
    "    ",
    "cut off",
    "[2023-03-01 10:00:00] #foo",
    "[2023-03-01 10:00:00] #foo ann:",
    "[2023-03-01 10:00:00] #foo ann: ",
    "[2023-03-01 10:00:00] #foo ann:  leading and trailing ",
    "[2023-03-01  10:00:00] #foo ann: shifted by a space",
    "[[2023-03-01 10:00:00]] ##f#oo a:nn:: doubled markers",
    "[2023-03-01 10:00:00] #f\roo ann: two\rreturns\r",
    "# log resumed after a crash",
    make_log_line("foo", "ann", 'quotes "inside", a \\ and a \x00'),
    make_log_line("foo", "ann", "bad " * 3000 + "Pog"),
    make_log_line("twice", "ann", "Sad  Hype " * 100),
    make_log_line("twice", "ann", "no emote " * 100),
    make_log_line("solo", "ann", "Alone Alone"),
    *(
        make_log_line("foo", "ann", "misdated", date=date)
        for date in ("2023-02-30", "2023-3-9", "0000-01-01", "٢٠٢٣-03-01")
    ),
    *(
        make_log_line("foo", "ann", "mistimed", time=time)
        for time in ("24:00:00", "23:59:60", "10:00", "10:00:00.5")
    ),
    make_log_line("foo", "ann", "before the epoch", "23:55:01", "1969-12-31"),
    make_log_line("foo", "ann", "on a leap day", "00:00:00", "2024-02-29"),
    *(
        make_log_line("solo", "cy", "visit", time)
        for time in ("08:00:00", "08:30:00", "09:00:01", "23:50:00")
    ),
    make_log_line("solo", "cy", "visit", "00:10:00", "2023-05-02"),
    *[make_log_line("foo", "spammer", "Hype Pog", "12:00:30", "2023-03-02")] * 25,
    *[make_log_line("nolist", "spammer", "bad", "12:00:30", "2023-03-02")] * 25,
]

METADATA = [
    ("FOO", "100", "10", "9", " 284 ", "1", "True", "English"),
    ("FOO", "100", "10", "9", " 284 ", "1", "True", "English"),
    ("foo", "1.5E+03", "n/a", "NaN", "99.9", "1,200", "FALSE", "english"),
    ("Foobar", "7", "", None, "1000", "Infinity", "", None),
    ("twice", "-4", "1e999", "1d", "100", "0x10", "False", 'Say "hi", twice'),
    ("Solo", "+.5", "5.", "\t5", "3", "٣", "True", " German "),
    ("CHÄN🎉", "90", "1", "1", "41", "1", "True", "line\nbreak"),
    ("null", "5000", "1", "1", "12", "1", "False", "null"),
    ("nolist", "n/a", "1", "1", "1.2k", "1", "False", "French"),
    ("007 ", "1", "1", "1", "1", "1", "False", "French"),
    ("", "1", "1", "1", "1", "1", "False", "French"),
    (None,) * 8,
]

EMOTE_LISTS = [
    ("foo", repr([*EMOTES, "", "Pog", "two words"])),
    ("foobar", repr([*EMOTES[:5], *(f"filler{i}" for i in range(4000))])),
    ("twice", "['Pog', 'Sad']"),
    ("twice", "['Pog', 'Sad']"),
    ("twice", '["Pog","Hype","\\u0067ood"]'),
    ("solo", " [ 'Alone' ,\n'it\\'s' ] "),
    ("chän🎉", "['🎉', '＾＾', ';)']"),
    ("null", "['null', '007']"),
    ("Foobar", "['meh']"),
    ("", "['Pog']"),
    (None, "['kind']"),
    (None, None),
    *(
        ("nolist", invalid_list)
        for invalid_list in (
            None,
            "",
            "[]",
            "['Pog'",
            "oops",
            "['\\x07']",
            "[1]",
            "[null]",
            "['Pog'] x",
            "[['Pog']]",
        )
    ),
]

WEIGHTS = [
    ("good", 900),
    ("bad", -900),
    ("kind", 350),
    ("pog", 120),
    ("sad", -1500),
    ("meh", -1),
    ("null", 7),
]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate the dataset's rows, keyed by table name."""
    rng = random.Random(5)

    def generate_message() -> str:
        return " ".join(rng.choices(EMOTES + WORDS, k=rng.choice([1, 1, 2, 3, 6])))

    def generate_log_line() -> str:
        time = (
            f"{rng.choice([0, 9, 23]):02}:{rng.randrange(60):02}:{rng.randrange(60):02}"
        )
        date = f"2023-03-{rng.choice([1, 2, 7, 8, 20]):02}"
        return make_log_line(
            rng.choice(CHANNELS), rng.choice(USERS), generate_message(), time, date
        ) + rng.choice(["", "\r"])

    lines = [
        *(generate_log_line() for _ in range(700)),
        *EDGE_CASE_LINES,
        *EDGE_CASE_LINES[:16],
    ]
    rng.shuffle(lines)
    labels = [
        "POSITIVE",
        "NEGATIVE",
        "POSITIVE",
        "NEGATIVE",
        "UNSURE",
        "positive",
        None,
    ]
    log_file_names = [*FILE_NAMES[1:], "empty-01.txt", "empty-02.txt"]
    return {
        "chat_lines": [
            (rng.choice(FILE_NAMES), 3 * i - 50, line) for i, line in enumerate(lines)
        ],
        "log_files": [
            (name, datetime(2023, 3, 5 * (i % 5 + 1)))
            for i, name in enumerate(log_file_names)
        ],
        "channel_metadata": METADATA,
        "emote_lists": EMOTE_LISTS,
        "model_weights": WEIGHTS,
        "labeled_messages": [
            (i, generate_message() if i % 11 else None, rng.choice(labels))
            for i in range(-20, 120)
        ],
    }
