"""Spark jobs for electricity-market metering file drops.

A market operator publishes, per retailer and month, ';'-separated files named
``<family><serial>.<version>``: hourly readings (``aenc``), loss-factor
snapshots (``tfroc``) and free-form tables of other families.  This package
catalogs those drops, resolves each metering point's loss factor, produces
loss-adjusted daily and monthly consumption reports, and consolidates any
family into one stacked table -- for any number of retailers, months and
versions in one Spark job.
"""

SCOPE = ["retailer", "period", "version"]
"""A report scope: one retailer, one month folder and one file version."""

FOLDER = ["retailer", "period"]
"""One retailer's month folder."""
