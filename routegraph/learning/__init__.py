"""Models trained on trips and computed distances.

In each pass, Spark aggregates the data into a few sums, and only the resulting small system is solved on the driver.
"""
