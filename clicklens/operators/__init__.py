"""``DataFrame -> DataFrame`` building blocks of the clickstream reports."""
