"""Ready-made jobs over the payment, account and parent/child event logs.

Each job has a DataFrame form (frames in, frame out) and a form taking
``(spark, base_dir)`` that reads the stored logs below ``base_dir``.
"""
