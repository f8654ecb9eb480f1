"""DataFrame operators over the shop's tables.

Every operator takes DataFrames with the shop's column names and returns a lazy
DataFrame; nothing that grows with the data is brought to the driver.
"""
