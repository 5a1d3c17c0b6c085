"""normix: finding the sub-populations hidden in a numeric column, on Spark.

Fits mixtures of univariate normal distributions by expectation-maximization,
many groups at once with one distributed aggregate per iteration, and scores,
labels and monitors measurements under fitted or published mixtures.
"""
