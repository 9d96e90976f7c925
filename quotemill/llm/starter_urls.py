"""Small hand-labelled set of synthetic URLs for training the URL filter until you have your own."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names typical of gambling, adult, pharmacy, advertising, link-farm, scam and piracy sites.
BLOCKED_SITES = """
    best-online-casino lucky-casino-bonus casino-jackpot slots-win-big poker-cash-win sports-bets
    top-bets-odds free-spins-bet roulette-jackpot-win betting-bonus-tips
    adult-videos adult-dating-now xxx-adult-cams free-porn-tube hot-sex-chat escort-girls-xxx
    cheap-viagra-pills diet-pills-cheap buy-pills-no-prescription discount-cialis-pharmacy
    ads-server banner-ads-network popup-ads click-track pixel-tracker ad-tracking affiliate-track
    link-farm content-farm-seo cheap-backlinks bulk-spam-mailer spam-bot-traffic seo-spam-links
    free-prize-winner get-rich-quick payday-loans-fast verify-account-login cheap-replica-watches
    warez-crack-keygen free-torrent-download
""".split()
BLOCKED_PATHS = """
    /casino/bonus /free-spins /xxx/videos /adult/cams /buy-viagra /cheap-pills /ads/banner
    /track/click /claim-prize /crack/keygen
""".split()

# Names typical of library, news, science, public, technical and personal sites.
ALLOWED_SITES = """
    encyclopedia open-library city-museum state-university research-institute science-journal
    daily-news the-morning-herald weather-service health-ministry national-archives public-radio
    developer-docs open-source-project mathematics-forum history-society free-software-guide
    garden-journal family-recipes travel-notes the-theatre-review northern-railway farmers-market
    birdwatching astronomy-club language-school photography-tutorials book-reviews town-council
    stadtbibliothek wetterdienst hochschule bibliotheque le-quotidien universidad noticias
    annas-notebook thoughts-and-things
""".split()
ALLOWED_PATHS = """
    /wiki/history /articles/science /docs/getting-started /news/world /about/contact
    /courses/algebra /recipes/bread /blog/spring-notes /research/papers /forum/questions
""".split()

# Every template is applied to every site, so the template does not leak the label.
URL_TEMPLATES = (
    "https://www.{site}.com/",
    "https://{site}.net{path}",
    "http://blog.{site}.org/en/{number}.html",
    "https://m.{site}.example/{number}/",
)


def build_starter_urls(spark: SparkSession) -> DataFrame:
    """Build the starter training set with columns ``url`` and ``label`` (1 = block, 0 = allow)."""
    classes = ((1, BLOCKED_SITES, BLOCKED_PATHS), (0, ALLOWED_SITES, ALLOWED_PATHS))
    label_by_url = {
        template.format(
            site=site, path=paths[i % len(paths)], number=1000 + 137 * i
        ): label
        for label, sites, paths in classes
        for i, site in enumerate(sites)
        for template in URL_TEMPLATES
    }
    rows = F.arrays_zip(F.lit(list(label_by_url)), F.lit(list(label_by_url.values())))
    return spark.range(1, numPartitions=1).select(F.inline(rows)).toDF("url", "label")
