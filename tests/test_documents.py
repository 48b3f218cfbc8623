import json
import os

from clickmart.sources import documents


def normalize(spark, docs):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "doc_seq long, doc string")
    return {r["doc_seq"]: r for r in documents.normalize_documents(df).collect()}


def test_normalisation_rules(spark):
    # made-up source documents, including deliberately broken ones
    doc = {"_id": {"$oid": "abc"}, "collection": "checkout_success", "time_stamp": "1772323356", "user_id_db": 12.0,
           "store_id": 31, "show_recommendation": True, "product_id": "p 1", "order_id": None,
           "option": {"a": 1}, "cart_products": [{"product_id": 7, "amount": "2.7", "price": "1,00", "option": [{"option_id": 7}, "x"]},
                                                  "junk", {"amount": "x"}, {"amount": None}, {"amount": -2.5}]}
    out = normalize(spark, [json.dumps(doc), '{"_id": {"$oid": "z"}, "cart_products": [{"amount": {"$numberDouble": "Infinity"}}]}',
                            "not json", json.dumps({"_id": {"$oid": "q"}, "option": "text"})])
    e = out[0]["event"]
    assert out[0]["error"] is None
    assert (e["event_id"], e["time_stamp"], e["user_id_db"], e["store_id"]) == ("abc", 1772323356, "12.0", "31")
    assert e["show_recommendation"] == "True" and e["order_id"] is None and e["product_id"] == "p 1"
    assert e["option"] == []
    cart = e["cart_products"]
    assert [c["amount"] for c in cart] == [2, 0, 0, -2]
    assert cart[0]["product_id"] == "7" and cart[0]["option"][0]["option_id"] == "7" and len(cart[0]["option"]) == 1
    assert out[1]["error"] is not None and out[2]["error"] is not None
    assert out[3]["event"]["option"] == [] and out[3]["event"]["cart_products"] == []
