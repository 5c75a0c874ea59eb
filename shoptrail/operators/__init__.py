"""Analytics operators: functions that transform DataFrames or fit small models on them.

The data may be heavily skewed towards any one user, brand, product or feature vector. Operators
therefore pre-aggregate within each task before shuffling, and salt hot keys where they cannot.
"""
