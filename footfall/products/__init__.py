"""Product analytics: clicks by sales area, the click-to-payment funnel, and related products."""
