"""Small input tables generated from edge-case values. All data, including malformed HTML and JSON, is synthetic."""

from __future__ import annotations

import json
import unicodedata
from datetime import datetime, timedelta
from html import escape
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from leasemill.presets import DOCUMENT_KEYS
from leasemill.schemas import INPUT_SCHEMAS

INDEX_URL = "https://rent.example/list/?page={}"

# One hour before the daylight saving time gap in the test session's time zone.
START = datetime(2024, 3, 10, 1)

FIELD_VALUES = {
    "title": [
        "Cho thuê nhà",
        "Cho thuê nhà",
        "Cho thuê nhà",
        '"Nhà" 🏠\nđẹp \\ <rẻ>',
        "",
        None,
    ],
    "address": [
        "12 Đường lê lợi, Quận 1",
        "12 ĐƯỜNG LÊ LỢI, QUẬN 1",
        "7 Hẻm 3",
        ", Quận 2",
        "𝐀 ấp",
        "ｚ ấp",
        "",
        None,
    ],
    "city": ["Vân Triều", "Vân Triều", "Lam Đàm", "", None],
    "district": [
        "Quận 1",
        "Quận 1",
        "Quận 1",
        "quận 1",
        "Huyện Nhà Bè",
        "HuQuậnyện",
        "",
        None,
    ],
    "ward": ["Phường 5", "Phường 5", "Phường Xã Đàn", "Xã Phước Kiển", "", None],
    "street": [
        "Đường NGUYỄN  hữu thọ",
        " đỗ\txuân HỢP ",
        "12A/3b ba-ĐÌNH",
        "Đường",
        "",
        None,
    ],
    "rental_price": [
        *(
            "9 Triệu",
            "9 Triệu",
            "1 Triệu",
            "3,5 Triệu/tháng",
            " 45TRIỆU /tháng ",
            "800 Nghìn",
            "1.234 Tỷ",
        ),
        *(
            "4.500.000 đ",
            ". đ",
            "1.2345 Triệu",
            "2148 Triệu",
            "2147483648 Triệu",
            "0 Triệu",
            "9 Triệu\n",
        ),
        *("300 USD", "Thỏa thuận", "٣ Triệu", None),
    ],
    "room_area": [
        "50 m2",
        "50.8 m2",
        "4x15 m",
        "m2",
        "0 m2",
        "900 m2",
        "Chưa rõ",
        None,
    ],
    "bedrooms": ["2 PN", "2-3 PN", " 000000000004 PN", "99999999999", "PN", None],
    "toilets": ["1 WC", "3 WC", "WC", None],
    "poster": ["An", "An", "an", "Bình ", "", None],
    "posting_date": [
        *(
            "05/10/2024",
            " 5/1/2024 ",
            "29/02/2024",
            "29/02/1900",
            "31/04/2024",
            "00/01/2024",
            "1/13/2024",
        ),
        *(
            "01/01/2100",
            "Hôm nay",
            "Hôm qua",
            "hôm nay",
            "003 ngày trước",
            "1000 ngày trước",
            "\t",
            " ",
            None,
        ),
    ],
    "type_of_listing": ["Tin thường", "Tin thường", "Tin VIP 1", None],
    "view_count": [
        "87",
        "3",
        "1.234",
        "1 000",
        " +12\n",
        "-5",
        "2147483648",
        "12 lượt",
        "",
        None,
    ],
}
FRAGMENTS = [
    *(
        "Nhà có nội thất,",
        "máy lạnh và WiFi",
        "wifi mạnh",
        "đẹp,có sân để xe",
        "nhà có sân rộng",
        "máy\nvà\tlạnh",
    ),
    *(
        "máy  lạnh mới",
        "máy lạnh",
        "đừng ngần ngại",
        "CÓ BAN CÔNG",
        "hẻm hẻm hẻm",
        "ưu tiên: hợp-đồng",
    ),
    *(
        unicodedata.normalize("NFD", "nội thất gỗ đẹp"),
        "không có wifi",
        "mới 100% ✅",
        " \x0b\r",
        "",
        None,
    ),
]
LOADED_ADDRESSES = [
    "12 Lê Lợi",
    "12 LÊ LỢI",
    "12 Le Loi",
    "12 Lê Lợ",
    "12 Lý Lộc",
    "13 Lê Lợi",
    "12",
    "",
    None,
]
DETAIL_URLS = [
    "https://rent.example/p/{}",
    "https://m.rent.example/p/{}",
    "https://rent.example/p/{}?b=2&a=1",
]
HREFS = [
    *(
        "/p/{}",
        "/p/{}",
        "../p/{}#top",
        " ./../list/../p/{}\n",
        "https://RENT.example/p/{}",
        "//m.rent.example/p/{}",
    ),
    *(
        "/p/{}?b=2&amp;a=1",
        "/p/{}?a=1&b=2",
        "/P/{}",
        "tin {}/",
        "?page={}",
        "#{}",
        "tel:{}",
        "/p/{}?x&copy=1",
    ),
    *(
        "https://rent.example:8443/p/{}",
        "https://rent.example@promo.test/{}",
        "https://notrent.example/p/{}",
    ),
]


def render_detail_html(listing: dict, links: list[str] = ()) -> str:
    """Render a detail page containing the listing's fields."""
    escaped_fields = {
        name: escape(listing.get(name) or "") for name in ("posting_id", *FIELD_VALUES)
    }
    description = "<br>".join(
        escape(fragment or "") for fragment in listing.get("description") or ()
    )
    related = "".join(f'<li><a href="{link}">Xem thêm</a>' for link in links)
    return """<!DOCTYPE html><html><head><script>s = '<p class="p-map">no</p>'</script></head><body>
<div class="dv-bre"><a>Trang chủ</a><a>{city}</a><a>{district}</a><a>{ward}</a><a>{street}</a></div>
<div class="dv-main-left">
<div><H1 CLASS='h2-title inhoa'>{title}</H1><p class=p-map><i></i>{address}</div>
<div class="dv-bds-ct"><span class="price">{rental_price}</span><span>{room_area}</span><i></i><span>{bedrooms}\
</span><span>{toilets}</span></div>
<div><div>Mô tả</div><div>{description}<b>not direct text</b></div></div>
<hr><div><img alt="a > b"></div><div></div><!-- <div></div> --><div></div>
<div><div>Thông tin</div><div><div><b>{posting_date}</b></div><div><b>expiry</b></div>
<div><b>{type_of_listing}</b></div><div><b>{posting_id}</b></div><div><b>{view_count}</b></div></div></div>
</div><div class="dv-info-mb"><div><span class="spname"><b>{poster}</b></span></div></div><ul>{related}</ul>
""".format(
        **escaped_fields, description=description, related=related
    )


def render_index_html(hrefs: list[str]) -> str:
    """Render an index page with the given listing links, plus decoy links that must not be extracted."""
    cards = "".join(
        f'<div class="dv-bds"><div><h3><a href="{href}">tin</a></h3><p></div></div>'
        for href in hrefs
    )
    decoys = '<div class="dv-bds vip"><div><h3><a href="/p/0"></div></div><div class="dv-bds"><div><h3><a>'
    return f"<html><body>{cards}{decoys}"


def _generate_listing(rng: Random) -> dict:
    posting_id = rng.choice(
        ["hot"] * 5 + [None, "", " 7"] + [str(rng.randrange(90))] * 8
    )
    description = rng.choice([None, *[rng.choices(FRAGMENTS, k=rng.randrange(5))] * 9])
    fields = {name: rng.choice(values) for name, values in FIELD_VALUES.items()}
    return {"posting_id": posting_id, **fields, "description": description}


def _generate_raw_listings(rng: Random) -> list[dict]:
    rows = []
    for seq in sorted(rng.sample(range(-(2**40), 2**61), 400)):
        offset = timedelta(
            days=rng.choice([0, 1, 14, 28, 43, 120]), minutes=rng.choice([0, 0, 90])
        )
        scraped_at = START + offset + timedelta(microseconds=rng.choice([0, 0, 1]))
        listing = (
            rng.choice(rows)
            if rows and rng.random() < 0.4
            else {**_generate_listing(rng), "scraped_at": scraped_at}
        )
        overrides = {
            name: _generate_listing(rng)[name]
            for name in ("posting_id", "rental_price")
            if rng.random() < 0.4
        }
        rows.append({**listing, **overrides, "ingest_seq": seq})
    return rng.sample(rows, len(rows))


def _generate_site_pages(rng: Random) -> list[dict]:
    def generate_links(count: int) -> list[str]:
        return [rng.choice(HREFS).format(rng.randrange(1, 25)) for _ in range(count)]

    rows = []
    for page_id in rng.sample(range(10**12), 160):
        if rng.random() < 0.2:
            url = INDEX_URL.format(rng.choice([1, 2, 5, 0, "02", "3&x", 10**10]))
            html = render_index_html(generate_links(5))
        else:
            url = rng.choice(DETAIL_URLS).format(rng.randrange(25))
            html = render_detail_html(_generate_listing(rng), generate_links(2))
        rows.append(
            {
                "page_id": page_id,
                "url": url,
                "crawl_no": rng.choice([1, 4, 9]),
                "fetched_at": START
                + timedelta(
                    minutes=rng.randrange(0, 120, 15), microseconds=rng.choice([0, 1])
                ),
                "http_status": rng.choice([200] * 12 + [404, 503, None]),
                "html": rng.choice(
                    [html] * 12
                    + [html[: html.rindex(">", 0, len(html) // 2) + 1], "", None]
                ),
            }
        )
    return [*rows, {**rows[0], "page_id": -1, "crawl_no": 6, "http_status": 500}]


def _generate_listing_docs(rng: Random) -> list[dict]:
    docs = [
        None,
        "",
        "not json",
        "[1]",
        "null",
        '{"Title": "cut',
        '{"Title": "a"} x',
        "{}",
    ]
    for _ in range(80):
        document = {
            DOCUMENT_KEYS[name]: value
            for name, value in _generate_listing(rng).items()
            if rng.random() < 0.97
        }
        overrides = [
            {"View": 12},
            {"View": 1.5},
            {"Title": True},
            {"Describe": "text"},
            {"Describe": [1]},
            {"title": {}},
        ]
        docs.append(
            json.dumps(
                document | rng.choice([{}] * 12 + overrides),
                ensure_ascii=rng.random() < 0.5,
            )
        )
    return [{"line_no": i * 1_000, "doc": doc} for i, doc in enumerate(docs)]


def _generate_loaded_tables(rng: Random) -> dict[str, list[dict]]:
    def choose_weighted(common, *others):
        return rng.choice([common] * 3 * len(others) + list(others))

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=10) + [rows[1]] * 40

    houses = [
        {
            "house_id": choose_weighted(f"H{i * 7}", f"X{i}999", f"H{i:019d}"),
            "address": rng.choice(LOADED_ADDRESSES),
            "num_bedrooms": choose_weighted(2, 3, None),
            "num_toilets": choose_weighted(1, 2, None),
            "room_area": rng.choice([50] * 8 + [20, 40, 45, 55, 60, 80, 400, 0, None]),
            "city": choose_weighted("Vân Triều", "Lam Đàm", None),
            "district": choose_weighted(" 1", " Nhà Bè", None),
            "ward": choose_weighted(" 5", "", None),
            "street": choose_weighted("Lê Lợi", None),
        }
        for i in range(70)
    ]
    posts = [
        {
            "post_id": str(i) if i else None,
            "views": rng.choice([None, 0, 5, 5, 80, 2**31 - 1]),
            "type_listing": "Tin thường",
            "rental_price": rng.choice(
                [None, 0, -1, 10**6, 800 * 10**6, 2**31]
                + [rng.randrange(5, 15) * 10**6] * 12
            ),
            "title": "",
            "poster": rng.choice(
                ["Agency", "Agency", "", None, "𝐀", "ｚ"]
                + [f"owner {rng.randrange(90)}"] * 4
            ),
            "content": choose_weighted(
                " ".join(filter(None, rng.choices(FRAGMENTS, k=3))), None
            ),
            "house_id": rng.choice(
                [houses[2]["house_id"]] * 3
                + ["lost", None]
                + [rng.choice(houses)["house_id"]] * 9
            ),
        }
        for i in range(160)
    ]
    amenity_names = {"AM1": "wifi", "AM2": "hẻm", "AM10": "hồ bơi", "AM3": "lò sưởi"}
    post_amenities = [
        {
            "post_id": str(i),
            "amenity_id": amenity_id,
            "amenity_name": amenity_names.get(amenity_id, "retired"),
        }
        for i in range(5, 170)
        for amenity_id, probability in {
            "AM1": 1.0,
            "AM2": 0.5,
            "AM10": 0.2,
            "AM99": 0.1,
        }.items()
        if rng.random() < probability
    ]
    return {
        "loaded_houses": add_duplicates(houses),
        "loaded_posts": [*add_duplicates(posts), posts[0]],
        "loaded_post_amenities": add_duplicates(post_amenities),
        "loaded_amenities": [
            {"amenity_id": amenity_id, "amenity_name": name, "amenity_category": "Any"}
            for amenity_id, name in amenity_names.items()
        ],
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed toward one posting, one house and one poster."""
    rng = Random(seed)
    phrases = [
        "WiFi",
        "wifi",
        "m.i",
        "100% ✅",
        " gần",
        "máy  lạnh",
        "sân để xe",
        "nhà có sân rộng",
        "  ",
        "",
        None,
    ]
    return {
        "raw_listings": _generate_raw_listings(rng),
        "site_pages": _generate_site_pages(rng),
        "listing_docs": _generate_listing_docs(rng),
        "keyword_lexicon": [
            {"category": category, "phrases": category_phrases}
            for category, category_phrases in {
                "All": phrases,
                "Again": ["wifi"],
                "Empty": [],
                "Null": None,
            }.items()
        ],
        "pages": [
            {
                "page_id": 1,
                "html": "<HTML LANG=vi><head><title>a&lt;b</title><body><nav><ul><li><a href=/x>x<li><a>y",
            },
            {
                "page_id": 2,
                "html": "<article><h1><b>no</b>one<!-- -->two</h1></article><div class='ad'> </div>",
            },
            {"page_id": 3, "html": ""},
            {"page_id": 4},
        ],
        **_generate_loaded_tables(rng),
    }


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table to the folder as Parquet and return the path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
