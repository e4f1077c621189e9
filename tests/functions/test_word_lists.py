"""Pin the word lists and rule weights, because the brute-force reference code shares them."""

from pyspark.sql.functions import col, explode, lit

from samefirm.functions import names, places
from samefirm.functions.scores import RULE_WEIGHTS
from samefirm.functions.word_lists import LEGAL_SUFFIXES, US_STATE_CODES


def apply_to_texts(spark, column_fn, texts):
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def test_expands_all_abbreviations(spark):
    addresses = {
        "rd st ave blvd dr ln": "road street avenue boulevard drive lane",
        "apt bldg fl flr": "apartment building floor floor",
        "nr opp sec soc colny hwy": "near opposite sector society colony highway",
        "mkt indest ind est po": "market industrial estate industrial estate post office",
        "dist stn jn crossg": "district station junction crossing",
        "appt appts ste": "apartments apartments suite",
    }
    assert apply_to_texts(spark, places.normalize_address, addresses) == list(
        addresses.values()
    )
    expanded_name = "private limited corporation incorporated company private limited"
    assert apply_to_texts(
        spark, names.canonical_name, ["pvt ltd corp inc co pvtltd"]
    ) == [expanded_name]


def test_normalizes_all_country_aliases(spark):
    countries = apply_to_texts(
        spark, places.normalize_country, ["usa", "us", "america", "in", "bharat", "fr"]
    )
    assert countries == ["united states"] * 3 + ["india"] * 2 + ["france"]


def test_recognizes_all_states(spark):
    indian_states = (
        "andhra pradesh,arunachal pradesh,assam,bihar,chhattisgarh,goa,gujarat,haryana,"
        "himachal pradesh,jharkhand,karnataka,kerala,madhya pradesh,maharashtra,manipur,meghalaya,"
        "mizoram,nagaland,odisha,punjab,rajasthan,sikkim,tamil nadu,telangana,tripura,"
        "uttar pradesh,uttarakhand,west bengal,delhi,puducherry,chandigarh,jammu and kashmir,ladakh"
    ).split(",")
    assert (
        apply_to_texts(
            spark, lambda text: places.state(text, lit("india")), indian_states
        )
        == indian_states
    )
    assert " ".join(sorted(US_STATE_CODES)) == (
        "AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS MT NC ND NE "
        "NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY"
    )


def test_legal_suffix_order():
    assert ",".join(LEGAL_SUFFIXES) == (
        "private limited,incorporated,corporation,pvt ltd,pvt ltd,limited,company,private,corp,"
        "llc,llp,ltd,corp,inc,pvt,ltd,inc,llc,llp,co,plc,pvt,co"
    )


def test_default_rule_weights():
    assert " ".join(f"{name}={weight}" for name, weight in RULE_WEIGHTS.items()) == (
        "name_jw=2.5 name_token_jaccard=1.0 addr_jw=2.0 addr_token_jaccard=2.5 phonetic_match=0.3 "
        "sorted_key_match=0.5 postal_match=2.0 state_match=0.5 tfidf_cosine=2.0 bias=-5.5"
    )
