"""URLs labelled by what their site is, to train the classifier of ``url_filter``.

The names are invented and stand under domains reserved for examples, so no real site is labelled.
Every name comes with every domain ending and language: neither says anything about a site.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

BLOCKED = {
    "gambling": "online-casino casinoroyal casino-bonus mega-casino casino777 poker-stars24 pokerbonus slots-jackpot jackpotslots sport-bets "
    "betsonline bets-bonus best-bets betwinner win-cash winbig free-slots free-spins roulette-win glucksspiel apuestas-casino paris-casino",
    "drugs": "pills-online pillshop diet-pills cheap-viagra viagra-pills cheapmeds cheap-drugs no-rx-pills sleeping-pills pillen-billig pastillas-baratas pilules",
    "adult": "adult-video adultcams adult-chat adults-only xxx-video xxxtube sex-cams sexchat porn-tube freeporn hot-cams sexe-video sexo-gratis",
    "advertising": "ads-server adserver ads-click clickads popup-ads ad-track adtracker click-track tracking-pixel track-click banner-ads ads-network",
    "spam": "spam-links spamblog link-farm linkfarm content-farm seo-spam backlinks-farm free-followers cheap-followers free-money get-rich-fast",
    "fraud": "free-iphone free-gift-win prize-win winner-prize cheap-rolex replica-watches crack-keygen warez-free free-crack fake-passport",
}
ORDINARY = {
    "press": "morning-herald daily-news the-observer evening-post weather-report northern-times theguardpost lokalzeitung la-gaceta le-courrier",
    "learning": "university mathematics-notes the-library open-lectures school-district physics-forum language-lessons bibliothek universidad lycee-moliere theorems grammar",
    "public": "city-council health-ministry national-archive fire-department public-transport court-records stadtverwaltung ayuntamiento mairie election-office",
    "culture": "theatre art-museum chamber-orchestra film-festival poetry-corner history-society cathedral konzerthaus museo-nacional theatre-national anthology",
    "trade": "furniture-store garden-centre book-shop bakery bicycle-repair car-parts hardware-store winery blumenladen ferreteria boulangerie leather-goods",
    "technology": "software-docs linux-users python-guide code-review database-notes electronics-lab robotics-club open-maps rechenzentrum information-station",
    "health": "health-clinic dental-practice physiotherapy therapist hospital-north nursing-home pharmacology-institute krankenhaus farmacia-central pharmacie",
    "home": "family-recipes knitting-patterns travel-diary mountain-hiking birdwatching chess-club the-other-garden grandmothers-kitchen wanderwege recetas cuisine",
    "work": "engineering-company law-office accountants construction-group logistics-partner consulting farmers-union handwerk abogados menuiserie the-north-thread",
    "science": "astronomy-station ocean-research climate-institute earth-observation geology-survey botanical-garden thermodynamics forschung investigacion recherche",
}
SUBDOMAINS, ENDINGS, LANGUAGES = ["", "www.", "m.", "blog."], ["com", "net", "org"], ["en", "fr", "de", "es"]


def site_urls(name: str) -> list[str]:
    """URLs of one site: under every domain ending and language, with changing subdomains and page numbers."""
    urls = []
    for i, ending in enumerate(ENDINGS):
        for k, language in enumerate(LANGUAGES):
            page = zlib.crc32(f"{name} {ending} {language}".encode()) % 10_000
            urls.append(f"https://{SUBDOMAINS[(i + k) % len(SUBDOMAINS)]}{name}.example.{ending}/{language}/{page}")
    return urls


def sites() -> list[tuple[str, bool]]:
    """The name of every labelled site, and whether it is to be blocked."""
    return [(name, blocked) for kinds, blocked in ((BLOCKED, True), (ORDINARY, False)) for names in kinds.values() for name in names.split()]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url`` and ``blocked`` for all URLs of the labelled sites."""
    return spark.createDataFrame([(url, blocked) for name, blocked in sites() for url in site_urls(name)], "url string, blocked boolean")
