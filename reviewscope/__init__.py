"""Negative-review analytics for a marketplace, built on Spark DataFrames.

The package loads and validates the nine marketplace tables, derives the order
populations the analyses share (latest review per order, primary payment,
delivery gap), measures negative-review rates over time and by delivery delay,
flags customer states, sellers, categories and payment types that stand out
among on-time orders, and ranks those factors.

Every function takes DataFrames (or a folder of tables) and returns a lazy
DataFrame; nothing collects table rows to the driver.
"""

NEGATIVE_MAX = 2
