"""A small hand-labelled table of addresses, from which the address model learns.

Names and paths carry the labels.  Each stands with every domain ending and language, so
neither of these says anything about an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What public block lists group as gambling, medicine, adult, advertising, loans, piracy and fraud.
BAD_HOSTS = """
    casino royal-casino casino-bonus poker poker-stars-live roulette blackjack-vip slots mega-slots jackpot lottery-winner
    bet bets sportsbet betting-odds bingo-cash
    pharmacy-discount no-prescription-meds pills diet-pills viagra cialis-generic steroids weight-loss-miracle
    porn porn-tube sex sex-cams xxx xxx-movies adult adult-dating escorts nude-girls hot-singles
    ads ads-server ads-network ads-manager ads-exchange adserver adclick banner-ads popunder tracking-pixel tracker web-tracker click-bait affiliate-clicks
    payday-loans instant-loan bad-credit-cash easy-money free-money forex-profit crypto-giveaway
    warez torrents-free cracked-software keygen serials free-downloads free-movies-hd free-gift-cards free-prizes
    spam spam-mail spammers comment-spam bulk-email-spam link-farm content-farm replica-watches fake-designer-bags
    phishing account-suspended malware virus-alert prize-winner you-won
""".split()

#: Kinds of sites and institutions, then towns and family names of several countries.
CLEAN_HOSTS = """
    school university library museum hospital parliament city-council fire-brigade police court embassy
    news weather radio television newspaper magazine dictionary encyclopedia archive atlas
    recipes bakery restaurant hotel campsite railway airport ferry bicycle motorcycle garage
    garden forest farm vineyard fishing sailing football tennis chess hiking skiing
    physics chemistry biology mathematics astronomy geology history philosophy economics linguistics
    software database compiler kernel python java open-source documentation forum wiki blog
    bank insurance accounting lawyers architects plumber carpenter electrician furniture bookshop
    cinema theatre orchestra choir painting photography pottery knitting
    family-photos photo-album mountain-guide water-supply waterworks city-tours night-trains fall-festival
    film-festival book-review garden-tools kitchen-recipes home-repair public-library primary-school sports-club
    chess-club health-centre science-magazine open-data web-design music-lessons travel-diary local-history
    river-cruises winter-sports summer-camp coffee-shop farmers-market art-gallery language-course car-repair
    free-university freedom trackside addison adriatic betty sextant winner-family cashmere
    london manchester bristol leeds edinburgh dublin boston chicago toronto sydney
    berlin hamburg muenchen koeln dresden leipzig stuttgart wien salzburg zuerich
    paris lyon marseille toulouse bordeaux nantes bruxelles geneve montreal dakar
    madrid barcelona sevilla valencia zaragoza bogota lima santiago montevideo caracas
    smith jones taylor brown wilson evans walker murphy campbell
    mueller schneider fischer weber becker hoffmann schulz krueger
    martin bernard dubois moreau laurent girard rousseau fournier
    garcia fernandez gonzalez rodriguez lopez sanchez ramirez navarro
""".split()

BAD_PATHS = "free-spins casino-bonus buy-viagra cheap-pills-online adult-videos xxx-clips porn-gallery betting-odds-win payday-loan crack-keygen".split()
CLEAN_PATHS = "1284 57.html 9031/ 640 about news/2024/ contact.html docs/install articles/312 history".split()

SUBDOMAINS = ["", "www.", "m.", "blog."]
ENDINGS = "com org net example.com example.org example.net".split()
LANGUAGES = "en de fr es".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url`` and ``blocked``, 1 for a bad name or a bad path and else 0.

    Clean addresses stand with every subdomain and so are the most, as they are on the web: a
    name that tells nothing is allowed.
    """
    words = lambda some: F.array(*map(F.lit, some))
    pick = lambda some, salt, *more: F.get(words(some), F.pmod(F.xxhash64("host", "ending", "language", *more, F.lit(salt)), F.lit(len(some))).cast("int"))

    def table(hosts: list[str], paths: list[str], blocked: int, subdomain: Column) -> DataFrame:
        spread = spark.range(1).select(F.explode(words(hosts)).alias("host")).select("host", F.explode(words(ENDINGS)).alias("ending"))
        spread = spread.select("*", F.explode(words(LANGUAGES)).alias("language"))
        spread = spread.select("*", subdomain.alias("subdomain"))
        url = F.concat(F.lit("https://"), "subdomain", "host", F.lit("."), "ending", F.lit("/"), "language", F.lit("/"), pick(paths, 2, "subdomain"))
        return spread.select(url.alias("url"), F.lit(blocked).alias("blocked"))

    bad_names = table(BAD_HOSTS, CLEAN_PATHS, 1, pick(SUBDOMAINS, 1))
    bad_paths = table(CLEAN_HOSTS[::4], BAD_PATHS, 1, pick(SUBDOMAINS, 1))
    return bad_names.union(bad_paths).union(table(CLEAN_HOSTS, CLEAN_PATHS, 0, F.explode(words(SUBDOMAINS))))
