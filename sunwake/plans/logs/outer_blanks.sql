'^' || ${blank} || '+|' || ${blank} || '+\z'
