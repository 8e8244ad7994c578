"""Campaign short-link funnel analytics on Spark.

Customer files become staged rows, staged rows get short links, sends, clicks and feedback fold
into a campaign fact, and reports roll the fact up by dealer territory. Every job is a
DataFrame plan; nothing is collected to the driver.
"""
