"""User analytics: visits, profiles, retention and linked accounts."""
