"""Configuration for the Vietnamese rental site: URLs, XPath selectors and word lists."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class SiteConfig:
    """URL patterns and XPath selectors for crawling a listing site."""

    index_url_prefix: str
    detail_url_marker: str
    allowed_domains: tuple[str, ...]
    link_selector: str
    text_selectors: Mapping[str, str]
    list_selectors: Mapping[str, str]


@dataclass(frozen=True)
class NegationWords:
    """Lexicon for negation detection: a cue from ``words``, optional ``verbs``, then terms joined by ``conjunctions``.

    A cue is ignored after one of the ``compound_starts``. The negation scope ends at any of the ``statement_starts``.
    """

    words: tuple[str, ...]
    compound_starts: tuple[str, ...]
    verbs: tuple[str, ...]
    conjunctions: tuple[str, ...]
    statement_starts: tuple[str, ...]


# XPaths of the detail page sections that contain the listing fields.
_BODY_XPATH = "//div[@class='dv-main-left']"
_AD_DETAILS_XPATH = f"{_BODY_XPATH}/div[7]/div[2]"
_BREADCRUMBS_XPATH = "//div[@class='dv-bre']"
_PROPERTY_DETAILS_XPATH = "//div[@class='dv-bds-ct']"

RENTAL_SITE = SiteConfig(
    index_url_prefix="https://rent.example/list/?page=",
    detail_url_marker="/p/",
    allowed_domains=("rent.example",),
    link_selector="//div[@class='dv-bds']/div/h3/a/@href",
    text_selectors={
        "posting_id": f"{_AD_DETAILS_XPATH}/div[4]/b/text()",
        "title": "//h1[@class='h2-title inhoa']/text()",
        "address": "//p[@class='p-map']/text()",
        "city": f"{_BREADCRUMBS_XPATH}/a[2]/text()",
        "district": f"{_BREADCRUMBS_XPATH}/a[3]/text()",
        "ward": f"{_BREADCRUMBS_XPATH}/a[4]/text()",
        "street": f"{_BREADCRUMBS_XPATH}/a[5]/text()",
        "rental_price": f"{_PROPERTY_DETAILS_XPATH}/span[@class='price']/text()",
        "room_area": f"{_PROPERTY_DETAILS_XPATH}/span[2]/text()",
        "bedrooms": f"{_PROPERTY_DETAILS_XPATH}/span[3]/text()",
        "toilets": f"{_PROPERTY_DETAILS_XPATH}/span[4]/text()",
        "poster": "//div[@class='dv-info-mb']//span[@class='spname']/b/text()",
        "posting_date": f"{_AD_DETAILS_XPATH}/div/b/text()",
        "type_of_listing": f"{_AD_DETAILS_XPATH}/div[3]/b/text()",
        "view_count": f"{_AD_DETAILS_XPATH}/div[5]/b/text()",
    },
    list_selectors={"description": f"{_BODY_XPATH}/div[3]/div[2]/text()"},
)

# The crawler's user agent, and the robots.txt for each of the site's origins.
CRAWLER_AGENT = "listingbot"
ROBOTS_FILES = {
    "https://rent.example": "User-agent: *\nDisallow: /*?\nAllow: /p/*src=list$\nDisallow: /tim/\n",
    "https://m.rent.example": "User-agent: *\nDisallow: /\nUser-agent: ListingBot\nDisallow: /*?\n",
}

# Maps each listing field to its key in the document collection.
DOCUMENT_KEYS = {
    "posting_id": "Posting_id",
    "title": "Title",
    "address": "Address",
    "city": "City",
    "district": "District",
    "ward": "Ward",
    "street": "Street",
    "rental_price": "Rental_price",
    "room_area": "Room_area",
    "bedrooms": "Bedrooms",
    "toilets": "Toilets",
    "poster": "poster",
    "posting_date": "Posting_date",
    "type_of_listing": "Type_of_listing",
    "view_count": "View",
    "description": "Describe",
}

# Words for "street", "ward", "commune", "urban district" and "rural district", removed from place names.
PLACE_TERMS = {
    "street": ("Đường",),
    "ward": ("Phường", "Xã"),
    "district": ("Quận", "Huyện"),
}

# Vietnamese stop words, removed before tagging.
STOP_WORDS = tuple(
    "và của là có trong với cho các về tại những một cái đã đến đi".split()
)

NEGATION = NegationWords(
    # "Not" and "not yet".
    words=("không", "ko", "chưa"),
    # "Hàng không" means "aviation".
    compound_starts=("hàng",),
    # "Have", "include", "come with", "install", "equip", "ready", "be allowed to", "be" and "be at".
    verbs=(
        "có",
        "bao gồm",
        "gồm",
        "kèm",
        "lắp",
        "trang bị",
        "sẵn",
        "được",
        "phải",
        "ở",
    ),
    # "And" and "or".
    conjunctions=("và", "lẫn", "hay", "hoặc"),
    # "But", "only", "near", "negotiate" and "prefer".
    statement_starts=("nhưng", "chỉ", "gần", "thương lượng", "ưu tiên"),
)

# The amenity keywords, by category.
AMENITY_KEYWORDS = {
    "Interior": ("nội thất", "nhà bếp", "tủ"),
    "Exterior": ("ban công", "cửa sổ", "có sân"),
    "Facilities": ("wifi", "thang máy", "máy lạnh"),
    "Location": ("mặt tiền", "hẻm", "gần"),
    "Pricing": ("thương lượng", "ưu tiên", "hợp đồng"),
}
AMENITY_NAMES = tuple(name for names in AMENITY_KEYWORDS.values() for name in names)
