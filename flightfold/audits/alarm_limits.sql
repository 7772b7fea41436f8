FROM (VALUES ('slot', 3000, 3000), ('status', 40, 60)) AS limits (feed_name, warning, critical)
