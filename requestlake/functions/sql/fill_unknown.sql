SELECT sr_number, zip_code, ward, community_area, police_district FROM $conform
