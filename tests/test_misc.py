from clickmart.plans import privacy


def test_masked_view_by_role(spark):
    # made-up contact data for the test
    rows = spark.createDataFrame([("e", "c", "janedoe@example.com", "10.1.2.3")],
                                 "event_id string, customer_id string, email_address string, ip_address string")
    admins = spark.createDataFrame([("somebody else",)], "user_name string")
    privacy.create_masked_view(rows, admins, "contacts_masked")
    privacy.create_masked_view(rows, admins.unionByName(spark.sql("SELECT current_user() AS user_name")), "contacts_seen")
    assert tuple(spark.table("contacts_masked").first())[2:] == ("ja****@example.com", "10.1.*.*")
    assert tuple(spark.table("contacts_seen").first())[2:] == ("janedoe@example.com", "10.1.2.3")
