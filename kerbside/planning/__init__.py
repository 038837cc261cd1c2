"""Network planning: bike rebalancing and the placement of new docks and stations."""
