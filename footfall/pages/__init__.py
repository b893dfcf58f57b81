"""Page analytics: navigation paths, conversion rates and funnels."""
