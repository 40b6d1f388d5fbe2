"""marketlens: marketplace order analytics as Spark DataFrame jobs.

Raw marketplace exports (orders, buyers, lines, payments, reviews, products,
sellers, category translations) are turned into order-, line- and buyer-level
models, checked by data-quality reports, and analysed for delivery delay versus
review score, 90-day repurchase, lifetime value, entry categories and seller
governance.  Every operator takes and returns DataFrames so that Catalyst plans
the whole chain; only small results (model coefficients, category levels) ever
reach the Spark driver.
"""

__version__ = "0.1.0"
