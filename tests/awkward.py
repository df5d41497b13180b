"""A small catalogue of edge cases. All rows, including the malformed ones, are synthetic."""

from datetime import datetime

from tests.builders import HEADER, book

_RAW_BOOKS = [
    book(None),
    book(None),
    book(
        None,
        "Only Without Id",
        1234.0,
        5.0,
        "wel",
        title="Orphan",
        description="Happy!",
    ),
    # Versions that differ only in which string is null, in whitespace, or in field boundaries.
    book(50001, "Ann Lee", 1999.0, 4.01, "eng", title="a"),
    book(50001, "Ann Lee, Bo Ray", 1999.5, 4.02, "fre", image_url="a"),
    book(50001, None, None, None, None, title="a", description=""),
    book(50002, "Ann Lee", 1990.0, 4.015, "English", title="a:", image_url="b"),
    book(
        50002,
        " Ann Lee ,, Ann Lee",
        1990.0,
        4.015,
        "English",
        title="a",
        image_url=":b",
    ),
    # Means and deviations that fall exactly on a rounding tie.
    *[book(10, "Half Way", 1955.0, rating, "ita") for rating in (4.0, 4.0, 4.0, 4.01)],
    *[book(11, "Below Zero", -0.5, rating, "lat") for rating in (-1.0, -1.01)],
    book(12, "King, Jr.", -725.0, 0.0, " eng", title="Ancient", description="..."),
    book(
        13,
        "\tAnn Lee,Ann\u00a0Lee,ann lee",
        -0.0,
        -0.0,
        "ENG",
        title="",
        description=" ",
    ),
    book(14, "Zo\u00e9 Roy,Zoe\u0301 Roy,Zoe Roy", 1e19, 8.7, "", description="\n"),
    book(
        15,
        "...,?!",
        2.0**63,
        3.0,
        "zxx",
        description="Not, happy. NEVER sad! no\nhappy not",
    ),
    book(
        16,
        ",",
        20110.0,
        None,
        "xx",
        title="No names",
        description="sad happy-sad sadly 2happy",
    ),
    book(
        2**40, "\uff21,\U0001d400", 999.5, 3.33, "jpn", title="\U0001f4da", row_index=-1
    ),
    book(2**40, "\uff21", 999.4, 3.34, "jpn", title="\uff21", row_index=-1),
    book(
        -7,
        "Bo Ray, Cy Orr",
        1899.0,
        2.5,
        None,
        description="\U0001f4da" * 160 + " happy",
    ),
    *[book(20 + n, "Never Rated", None, None, "gla") for n in range(3)],
    *[
        book(
            60000,
            "Hot Hand, Cy Orr",
            2001.0,
            4.5,
            "eng",
            title="Magic",
            description="War. Love!",
        )
        for _ in range(20)
    ],
    book(
        30,
        "Di Fox",
        2001.0,
        4.0,
        "eng",
        title="Wizards and war",
        description="The end. \tMagic wins.  Magic wins. Love_magic?! The the the\n\n . war, War",
    ),
    book(
        31,
        "Di Fox",
        2002.0,
        3.995,
        "eng",
        title="Love",
        description="romance " * 3000 + "sad",
    ),
    book(
        32,
        "Di Fox",
        2009.0,
        3.99,
        "eng",
        title="Love",
        description="The. A. The a. Of.",
    ),
]


def _make_incoming_book(delivery_no, day, *args, **kwargs):
    changed_at = datetime(2024, 9, day, 23, 59) if day else None
    return book(*args, delivery_no=delivery_no, changed_at=changed_at, **kwargs)


_INCOMING_BOOKS = [
    _make_incoming_book(1, None, None, "No Id", 1111.0, 1.0, "hun"),
    _make_incoming_book(1, 1, 50000, "Low Id", 1112.0, 1.0, "cze", title="Low"),
    _make_incoming_book(
        1, 2, 50001, "Ann Lee, Late Partner", 1850.0, 1.0, "kor", title="A"
    ),
    _make_incoming_book(
        1, 9, 50003, "Ed Kim", 2023.0, 4.5, "spa", title="New", description="Happy war."
    ),
    _make_incoming_book(
        1, 9, 50003, "Ed Kim", 2023.0, 4.5, "spa", title="New", description="Happy war."
    ),
    _make_incoming_book(
        2, 3, 50003, "Ed Kim, Flo Ng", 2024.0, 3.0, "spa", title="Newer"
    ),
    _make_incoming_book(2, None, 30, None, None, None, None, title="A first title"),
    _make_incoming_book(
        2, 9, 31, None, None, None, None, title=None, description="Sorts last"
    ),
    _make_incoming_book(
        5, 4, 50004, None, 1891.0, 2.0, None, row_index=None, title="b"
    ),
    _make_incoming_book(
        5, 4, 50004, "Gus Po", 2023.5, None, None, row_index=0, title="c"
    ),
    _make_incoming_book(
        9, 4, 50004, "Hal Wu", 2029.0, 5.0, "kor", title="d", description="Not sad."
    ),
    _make_incoming_book(9, 1, 60000, "Hot Hand, Ed Kim", 2001.0, 1.0, "cze"),
]

_CSV = (
    f"{HEADER}\r\n"
    '0,1,"Ann Lee, Bo Ray",1999.0,"Two\r\nlines",eng,4.00,c:\\img\\,"Say ""magic""\nnow"\r\n'
    "\r\n\n"
    '1,+50001,NULL,"null",5" disk,"",1e0, padded ,NULL\r\n'
    "2,9223372036854775807,#Cy,-.5,Null,eng,5.,u,happy war\n"
    "3,9223372036854775808,X,2000,Overflow,eng,4,u,d\n"
    "1.0,4,X,NaN,First bad column wins,eng,4,u,d\r\n"
    '5,5,X,Infinity,"Quoted, and\nbroken",eng,4,u,""\n'
    '6,6,X,2000,Comma,eng,"4,5",u,d\n'
    "7,7,X,1e999,Too large,eng,4d,u,d\n"
    "bad,8,X,2000,Trailing comma,eng,4,u,d,\n"
    "bad,9,X,2000,One short,eng,4,u\n"
    ' \n""\n'
    ",,,,,,,,\n"
    f"{HEADER}\n"
    "10,10,Last Line,2000,No ending,eng,4,u,love"
)
_INCREMENTAL_CSV = f"{HEADER}\n0,50001,Di Fox,2023,Known,kor,3,u,sad\n1,50009,Ed Kim,1850,New,jpn,4,u,\n"

_UPLOADS = [
    ("books_stage", "books.csv", _CSV),
    ("books_stage", "_leading underscore.csv", f"{HEADER}\n0,2,A,2000,T,eng,3,u,d\n"),
    (
        "books_stage",
        ".hidden: 100%25 [a+b]*.csv.gz",
        f"{HEADER}\n0,3,A,2000,T,eng,3,u,d\n1;2;3\n",
    ),
    ("books_stage", "b\u00fccher \U0001f4da.csv", f"{HEADER}\nonly;one;field\n"),
    ("books_stage", "7~" + "long" * 62 + ".csv", f"{HEADER}\n0,4,A,2000,T,eng,3,u,d\n"),
    ("books_stage", "%_.\U0001f4da" * 36, f"{HEADER}\n0,5,A,2000,T,eng,3,u,d\n"),
    ("books_stage", "books.csv", ""),
    ("books_stage", "header.csv", HEADER),
    ("books_incremental_stage", "book_incremental.csv", _INCREMENTAL_CSV),
    ("books_incremental_stage", "book_incremental.csv", _INCREMENTAL_CSV),
    ("books_incremental_stage", "Book_Incremental.csv", _INCREMENTAL_CSV),
    ("books_incremental_stage", "book_incremental.csv.bak", _INCREMENTAL_CSV),
    ("books_stage", "no header.csv", '\n1,6,A,2000,T,eng,4,u,"NULL\r"\r\n'),
    ("_model=stage [1]~", "model.yaml", "a: 1\r\rb: 2\r\n\n"),
]

_RESPONSES = [
    None,
    "",
    "null",
    "[]",
    '{"results": []}',
    '{"results": null}',
    '{"results": "[1]"}',
    '{"Results": [{"title": "Wrong case"}]}',
    '{"results": [{"title": "Cut off"}',
    '{"results": []} trailing',
    '{"results": []}, {"results": []}',
    "{'results': []}",
    '{"error": {"code": 1}}',
    '{"results": [{"title": "Repeated key"}], "x": 1, "x": 2}',
    ' {"more": 1, "results": [{"title": "Caf\\u00e9 \\"x\\"", "authors": 5}, null, 7, [], {}]}\n',
    '{"results": [{"title": {"a": 1}, "authors": true, "description": "null"}]}',
]

_REQUESTS = [
    None,
    "[]",
    '{"query": "magic", "columns": ["title"], "limit": 1} trailing',
    '{"query": "MAGIC, magic war", "columns": ["title", "title"], "limit": 1, "more": {}}',
    '{"query": "love", "columns": ["description", "authors"], "limit": 5000000000}',
    '{"query": "war", "columns": ["title"], "limit": 1, "x": 1, "x": 2}',
    '{"query": "", "columns": ["title"], "limit": 1}',
    '{"query": "happy", "columns": ["title"], "limit": 9}',
    '{"query": 5, "columns": ["title"], "limit": 1}',
    '{"query": "war", "columns": "title", "limit": 1}',
    '{"query": "war", "columns": ["title", null], "limit": 1}',
    '{"query": "war", "columns": ["Title"], "limit": 1}',
    *(
        f'{{"query": "war", "columns": ["title"], "limit": {limit}}}'
        for limit in ("0", "-1", "1.5", "2.0", '"2"', "true", "null")
    ),
]

TABLES = {
    "raw_books": _RAW_BOOKS,
    "incoming_books": _INCOMING_BOOKS,
    "stage_files": [
        (index - 1, stage, name, datetime(2024, 10, 1 + index), text)
        for index, (stage, name, text) in enumerate(_UPLOADS)
    ],
    "search_log": [
        (index, index % 2, datetime(2024, 10, 1 + index % 3, 23, 59), text)
        for index, text in enumerate(_RESPONSES)
    ]
    * 2,
    "search_requests": list(enumerate(_REQUESTS)),
    "sentiment_labels": [
        (1, 31, -1),
        (2, 31, 1),
        (3, -7, 1),
        (4, None, 1),
        (5, 32, 7),
        (6, 30, 1),
    ],
    "opinion_words": [
        ("happy", 2),
        ("sad", -1),
        ("war", 0),
        ("no", -1),
        ("it's \\", 1),
    ],
    "stop_words": [("the",), ("a",), ("of",)],
}
