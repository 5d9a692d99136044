"""DataFrame transformations. They are parameterized by column name and do not depend on specific tables."""
